"""The whole extract, transform and load job of the film catalogue.

Extract the three sources, build the film table, convert the rating log's
epoch seconds to timestamps, and load three tables: ``movies``,
``ratings`` and ``movies_with_ratings``.  With ``mode='overwrite'`` a rerun
on new source files replaces the tables instead of failing or doubling them; the
old tables stay as they are until all new ones are complete.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.casts import epoch_to_timestamp
from marquee.operators.ratings import attach_rating_counts
from marquee.plans.movies import movies_table, rating_counts
from marquee.session import materialize
from marquee.sinks.tables import (LoadReport, TableTarget, beside, load_table, publish,
                                  read_target, target_exists)

TABLE_NAMES = ("movies", "ratings", "movies_with_ratings")


def ratings_for_load(ratings: DataFrame) -> DataFrame:
    """The rating log with ``timestamp`` as a UTC timestamp; every row kept."""
    return ratings.select("userId", "movieId", "rating",
                          epoch_to_timestamp(F.col("timestamp")).alias("timestamp"))


def run_etl(wiki_records: DataFrame, metadata: DataFrame, ratings: DataFrame,
            targets: dict[str, TableTarget], mode: str = "errorifexists") -> list[LoadReport]:
    """Transform the sources and load the three tables named in ``targets``
    (keys ``movies``, ``ratings``, ``movies_with_ratings``).

    The film table does not depend on the ratings, so both load as concurrent
    Spark jobs.  Ratings are counted from their new table unless it is in a database, so
    that a raw log is parsed once; the enriched table is then built from the stored
    film table and the stored counts.
    """
    spark = wiki_records.sparkSession
    if mode in ("error", "errorifexists"):
        present = [name for name in TABLE_NAMES if target_exists(spark, targets[name])]
        if present:
            raise FileExistsError(f"already loaded, nothing was written: {', '.join(present)}")
    final = targets
    if mode == "overwrite":
        targets = {name: t if t.jdbc_url else beside(t, "new") for name, t in targets.items()}
    movies = movies_table(wiki_records, metadata)
    with ThreadPoolExecutor(max_workers=2) as pool:
        movies_load = pool.submit(load_table, movies, targets["movies"], mode)
        ratings_load = pool.submit(load_table, ratings_for_load(ratings), targets["ratings"],
                                   mode)
        ratings_report = ratings_load.result()
        # With other modes the table may hold earlier ratings too.
        stored_alone = mode in ("error", "errorifexists", "overwrite") and not targets["ratings"].jdbc_url
        counts, values = rating_counts(read_target(spark, targets["ratings"]) if stored_alone else ratings)
        reports = [movies_load.result(), ratings_report]
    # Build the enriched table from the stored film table instead of
    # recomputing the join.
    if targets["movies"].jdbc_url:
        stored = materialize(movies, "movies")
    else:
        stored = read_target(spark, targets["movies"])
    enriched = attach_rating_counts(stored, counts, values)
    reports.append(load_table(enriched, targets["movies_with_ratings"], mode))
    for name in TABLE_NAMES:
        if targets[name] != final[name]:
            publish(spark, targets[name], final[name])
    return [replace(report, target=final[name].path or final[name].table)
            for name, report in zip(TABLE_NAMES, reports)]


def parquet_targets(root: str) -> dict[str, TableTarget]:
    """One Parquet folder per table under ``root``."""
    return {name: TableTarget(path=f"{root.rstrip('/')}/{name}") for name in TABLE_NAMES}


def report_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    """The load reports as a small DataFrame."""
    return spark.createDataFrame(
        [(r.target.rstrip("/").rsplit("/", 1)[-1], r.rows_loaded, r.elapsed_seconds)
         for r in reports],
        "table string, rows_loaded bigint, elapsed_seconds double")
