"""Readers for the three catalogue sources stored as Parquet tables.

A data folder holds one Parquet table per source:

* ``wiki_records``  -- ``pos BIGINT, record STRING``: one raw infobox JSON
  object per row; ascending ``pos`` is file order.
* ``film_metadata`` -- 24 text columns exported from the metadata CSV.
* ``film_ratings``  -- ``userId, movieId BIGINT, rating DOUBLE,
  timestamp BIGINT`` (epoch seconds).

Parquet keeps column pruning and filter push-down at the scan; the readers
only name the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, DoubleType, StringType, StructField, StructType

WIKI_RECORDS = "wiki_records"
FILM_METADATA = "film_metadata"
FILM_RATINGS = "film_ratings"
#: Tables that continue the rating log, in the order in which they arrive.
LATER_RATINGS = ("new_ratings_1", "new_ratings_2", "new_ratings_3")

#: Columns of the metadata export, in the export's order.
METADATA_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries",
    "release_date", "revenue", "runtime", "spoken_languages", "status",
    "tagline", "title", "video", "vote_average", "vote_count",
]

METADATA_SCHEMA = StructType([StructField(c, StringType()) for c in METADATA_COLUMNS])

RATINGS_SCHEMA = StructType([
    StructField("userId", LongType()),
    StructField("movieId", LongType()),
    StructField("rating", DoubleType()),
    StructField("timestamp", LongType()),
])

WIKI_SCHEMA = StructType([
    StructField("pos", LongType()),
    StructField("record", StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw infobox records: ``pos, record``."""
    return spark.read.schema(WIKI_SCHEMA).parquet(table_path(data_dir, WIKI_RECORDS))


def read_film_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata export, every column as text."""
    return spark.read.schema(METADATA_SCHEMA).parquet(table_path(data_dir, FILM_METADATA))


def read_film_ratings(spark: SparkSession, data_dir: str, later: Sequence[str] = ()) -> DataFrame:
    """The rating log with epoch-second timestamps, and the ``later`` tables that
    continue it."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(
        *[table_path(data_dir, name) for name in (FILM_RATINGS, *later)])
