"""Several tables that change together, in numbered versions.

A version is one small file that names, for each table, the Parquet folders that
hold it.  A job first writes its folders and then the next version's file, so all
of its tables become visible in one step, or none if it dies.  Readers take the
newest version and keep all of its tables, whatever is published meanwhile, since
folders are never changed once a version names them.  A job that adds rows names
one more folder and leaves the old ones as they are.

Old versions stay readable; expire their files, and then the folders that no file
names any more, like other old data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Version:
    """``tables`` by name, each a list of folders; ``notes`` for the jobs that write
    them.  Number 0 stands for a catalogue without any version."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows of the table as they are in this version."""
        return spark.read.parquet(*self.tables[name])


def _folder(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/versions")
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def current_version(spark: SparkSession, root: str) -> Version:
    """The newest complete version of the catalogue in the folder ``root``."""
    path, files = _folder(spark, root)
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(path, "*.json")) or []
    if not len(found):
        return Version()
    newest = max((status.getPath() for status in found), key=lambda p: int(p.getName()[:-5]))
    text = "\n".join(r.value for r in spark.read.text(newest.toString()).collect())
    return Version(int(newest.getName()[:-5]), **json.loads(text))


def publish_version(spark: SparkSession, root: str, before: Version, tables: dict[str, list[str]],
                    notes: dict[str, int] | None = None) -> Version:
    """Make the version after ``before`` visible: its tables, with ``tables`` added
    or replaced.  If another job has published since ``before`` was read, nothing
    changes and this job fails."""
    new = Version(before.number + 1, before.tables | tables, before.notes | (notes or {}))
    path, files = _folder(spark, root)
    name = spark._jvm.org.apache.hadoop.fs.Path
    draft = name(path, f"{new.number}-{spark._jvm.java.util.UUID.randomUUID()}.draft")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps({"tables": new.tables, "notes": new.notes}).encode()))
    out.close()
    target = name(path, f"{new.number}.json")
    # A rename puts the whole file in place at once, and never over another one.
    if files.exists(target) or not files.rename(draft, target):
        raise FileExistsError(f"another job published version {new.number} of {root}")
    return new
