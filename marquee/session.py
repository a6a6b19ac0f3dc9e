"""Session settings and shared working folders.

The jobs depend on two session properties:

* the session time zone is UTC, so epoch-second conversions are stable;
* a shared checkpoint folder (``spark.checkpoint.dir``) exists for
  checkpoints, streaming state and the tables that load jobs write.  On a
  cluster this must be a shared file system; it is read from the session and
  only filled in when the session leaves it unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every marquee job expects; applied only where the caller has not
#: chosen a value.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "marquee", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def default_checkpoint_root(master: str, home: str, warehouse: str) -> str:
    """The checkpoint folder where none is set: ``home`` is the user's folder on
    the default file system."""
    if not home.startswith("file:"):
        return home.rstrip("/") + "/_marquee_checkpoints"
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return warehouse.rstrip("/") + "/_marquee_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a folder on the session's default file system is registered
    as the checkpoint folder.  If that is a local disk, only a local session can
    use it (under its warehouse folder); on a cluster this is an error, since
    executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = default_checkpoint_root(
            sc.master, sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
            .getHomeDirectory().toString(), spark.conf.get("spark.sql.warehouse.dir"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Store ``df`` as Parquet in the shared checkpoint folder and return a
    DataFrame reading the stored copy.

    Used for small intermediate tables that several steps read.  The plan
    runs once (a reliable ``checkpoint()`` would run it a second time to
    write it), later filters and joins read the stored rows instead of
    recomputing and re-parsing the lineage, the planner sees the stored
    size when it picks a join strategy, and a lost executor does not force a
    recomputation from the raw sources.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
