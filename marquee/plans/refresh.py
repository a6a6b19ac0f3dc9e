"""Keep the published film catalogue up to date.

:func:`publish_catalog` runs the whole job and shows its three tables in one
step.  :func:`load_films` and :func:`refresh_ratings` keep films with their rating
counts: a refresh reads only the rating files that were not counted before.  It
stores their counts as one more delta, whose rows follow the films and values that
the new files touch.  Readers add the deltas up, and from time to time they are
merged into one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ratings import (attach_rating_counts, distinct_rating_values,
                                       rating_value_counts)
from marquee.plans.etl import parquet_targets, run_etl
from marquee.sinks.versions import Version, current_version, publish_version
from marquee.sources.catalog import RATINGS_SCHEMA

#: Deltas of a table that readers put together at most before they are merged.
MOST_DELTAS = 16
COUNTS, FILES, FILMS, RATED = "rating_counts", "counted_files", "films", "films_with_ratings"
OPINIONS = "current_ratings"


def new_folder(root: str, table: str) -> str:
    """A place for rows of ``table`` that no version names yet."""
    return f"{root.rstrip('/')}/data/{table}-{uuid.uuid4().hex[:12]}"


def publish_catalog(root: str, wiki_records: DataFrame, metadata: DataFrame, ratings: DataFrame) -> Version:
    """Build the film, rating and film-with-ratings tables and publish them
    together.  If the job fails, readers keep the tables that they have."""
    spark = wiki_records.sparkSession
    before = current_version(spark, root)
    targets = parquet_targets(new_folder(root, "catalog"))
    run_etl(wiki_records, metadata, ratings, targets)
    return publish_version(spark, root, before, {name: [t.path] for name, t in targets.items()})


def add_delta(spark: SparkSession, root: str, version: Version, table: str, rows: DataFrame,
              merge: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Store ``rows`` as one more delta of ``table``; returns the folders that now
    hold it.  The ones before are merged into one when they have become many."""
    folder, deltas = new_folder(root, table), version.tables.get(table, [])
    rows.write.parquet(folder)
    if len(deltas) < MOST_DELTAS:
        return [*deltas, folder]
    merged = new_folder(root, table)
    merge(version.read(spark, table)).write.parquet(merged)
    return [merged, folder]


def added_up(deltas: DataFrame) -> DataFrame:
    """One row for each film and rating value."""
    return deltas.groupBy("movieId", "rating").agg(F.sum("count").alias("count"))


def merged_counts(spark: SparkSession, version: Version) -> DataFrame:
    """``movieId, rating, count`` over all deltas."""
    if COUNTS not in version.tables:
        return spark.createDataFrame([], "movieId long, rating double, count long")
    return added_up(version.read(spark, COUNTS))


def add_counts(spark: SparkSession, root: str, version: Version, ratings: DataFrame) -> list[str]:
    """Store the counts of new ``ratings``; returns the folders of all counts."""
    return add_delta(spark, root, version, COUNTS, rating_value_counts(ratings), added_up)


def newest(ratings: DataFrame) -> DataFrame:
    """The newest rating of each user and film; of several in the same second, the
    highest.  Rows without a user or a rating do not count."""
    return (ratings.where("userId is not null and rating is not null").groupBy("userId", "movieId")
            .agg(F.max(F.struct("timestamp", "rating")).alias("last"))
            .select("userId", "movieId", "last.rating", "last.timestamp"))


def merge_user_ratings(spark: SparkSession, root: str, ratings: DataFrame) -> DataFrame:
    """Merge a file of the rating log into the stored current ratings, which are
    returned.  Late rows never replace newer ones, so neither the order of the files
    nor merging one twice matters."""
    before = current_version(spark, root)
    folders = add_delta(spark, root, before, OPINIONS, newest(ratings), newest)
    return newest(publish_version(spark, root, before, {OPINIONS: folders}).read(spark, OPINIONS))


def load_films(spark: SparkSession, root: str, films: DataFrame, rating_paths: list[str]) -> None:
    """Store ``films`` (``kaggle_id`` and any other columns) and count all ratings of
    the Parquet tables ``rating_paths``.  Counts of an earlier load are dropped."""
    folder = new_folder(root, FILMS)
    films.write.parquet(folder)
    before = current_version(spark, root)
    kept = {name: paths for name, paths in before.tables.items() if name not in (COUNTS, FILES)}
    refresh_ratings(spark, root, rating_paths, Version(before.number, kept | {FILMS: [folder]}, before.notes))


def refresh_ratings(spark: SparkSession, root: str, rating_paths: list[str],
                    version: Version | None = None) -> DataFrame:
    """Count the files of ``rating_paths`` that no earlier run has counted, and bring
    the stored films with rating counts up to date.

    Returns what changed: ``kaggle_id, rating, count_before, count_after``.  A file is
    known by its path, so files must not change once they are there.  Without a new
    file nothing is written.
    """
    before = version or current_version(spark, root)
    listed = spark.createDataFrame([(unquote(f),) for path in rating_paths for f in spark.read.parquet(path).inputFiles()],
                                   "file string")
    known = before.read(spark, FILES) if FILES in before.tables else listed.limit(0)
    new = [r.file for r in listed.join(known, "file", "left_anti").distinct().collect()]
    if not new:
        return spark.createDataFrame([], "kaggle_id long, rating double, count_before long, count_after long")

    counts = add_counts(spark, root, before, spark.read.schema(RATINGS_SCHEMA).parquet(*new))
    files, rated = new_folder(root, FILES), new_folder(root, RATED)
    spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.parquet(files)
    after = Version(before.number, before.tables | {COUNTS: counts})
    films, merged = after.read(spark, FILMS), merged_counts(spark, after)
    attach_rating_counts(films, merged, distinct_rating_values(merged)).write.parquet(rated)
    publish_version(spark, root, before, {COUNTS: counts, RATED: [rated],
                                          FILES: [*before.tables.get(FILES, []), files]})

    added = spark.read.parquet(counts[-1]).where("count > 0").withColumnRenamed("count", "added")
    earlier = merged_counts(spark, before)
    ids = films.select(F.col("kaggle_id").alias("movieId")).distinct()
    count = F.coalesce("count", F.lit(0))
    return (added.join(ids, "movieId", "left_semi").join(earlier, ["movieId", "rating"], "left")
            .select(F.col("movieId").alias("kaggle_id"), "rating", count.alias("count_before"),
                    (count + F.col("added")).alias("count_after")))
