"""Reports over the metadata export and its typed form.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
SQL constants beside them state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.casts import flag_to_boolean
from marquee.operators.profile import constant_columns, schema_profile, value_counts
from marquee.operators.rows import sample_rows
from marquee.plans.metadata import bad_adult_rows, clean_film_metadata as clean_metadata
from marquee.queries.common import metadata
from marquee.sources.catalog import METADATA_COLUMNS

SAMPLE_ROWS = 5
SAMPLE_SEED = 42


def metadata_bad_adult_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose adult flag is neither 'True' nor 'False' (broken rows)."""
    return bad_adult_rows(metadata(spark, data_dir))


METADATA_BAD_ADULT_ROWS_SQL = """
SELECT * FROM film_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')"""


def metadata_adult_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw adult value, null included."""
    return value_counts(metadata(spark, data_dir), "adult", count_name="rows")


METADATA_ADULT_COUNTS_SQL = "SELECT adult, count(*) AS rows FROM film_metadata GROUP BY adult"


def metadata_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the raw video flag among non-adult rows, with its
    boolean reading."""
    kept = metadata(spark, data_dir).where(F.col("adult") == "False")
    counts = value_counts(kept, "video", name="video_raw", count_name="rows")
    return counts.select("video_raw", flag_to_boolean(F.col("video_raw")).alias("is_video"),
                         "rows")


METADATA_VIDEO_COUNTS_SQL = """
SELECT video AS video_raw, coalesce(video = 'True', false) AS is_video, count(*) AS rows
FROM film_metadata WHERE adult = 'False' GROUP BY video"""


def metadata_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw metadata column with its type and non-null count."""
    return schema_profile(metadata(spark, data_dir))


METADATA_SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", 'string' AS type, count({c}) AS non_null, "
    f"count(*) AS rows FROM film_metadata" for c in METADATA_COLUMNS)


def metadata_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata columns holding one value over all non-adult rows."""
    kept = metadata(spark, data_dir).where(F.col("adult") == "False").drop("adult")
    return constant_columns(kept)


METADATA_CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\" FROM film_metadata WHERE adult = 'False' "
    f"HAVING count(*) > 0 AND count(DISTINCT {c}) "
    f"+ CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END = 1"
    for c in METADATA_COLUMNS if c != "adult")


def metadata_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few metadata rows drawn at random without replacement."""
    return sample_rows(metadata(spark, data_dir), SAMPLE_ROWS, SAMPLE_SEED)


def clean_film_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed non-adult metadata rows; fails on bad numbers or dates."""
    return clean_metadata(metadata(spark, data_dir))


CLEAN_FILM_METADATA_SQL = """
SELECT belongs_to_collection, CAST(budget AS BIGINT) AS budget, genres, homepage,
       CAST(id AS BIGINT) AS id, imdb_id, original_language, original_title, overview,
       CAST(popularity AS DOUBLE) AS popularity, poster_path, production_companies,
       production_countries, CAST(release_date AS DATE) AS release_date,
       CAST(revenue AS DOUBLE) AS revenue, CAST(runtime AS DOUBLE) AS runtime,
       spoken_languages, status, tagline, title, coalesce(video = 'True', false) AS video,
       CAST(vote_average AS DOUBLE) AS vote_average,
       CAST(CAST(vote_count AS DOUBLE) AS BIGINT) AS vote_count
FROM film_metadata WHERE adult = 'False'"""


def metadata_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-database ids held by more than one non-adult metadata row: each
    copy makes its own pair when the sources are joined."""
    kept = metadata(spark, data_dir).where(F.col("adult") == "False")
    counts = kept.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
    return counts.where(F.col("rows") > 1)


METADATA_REPEATED_IDS_SQL = """
SELECT imdb_id, count(*) AS rows, count(DISTINCT id) AS ids FROM film_metadata
WHERE adult = 'False' AND imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) > 1"""
