"""Reports over the rating log, and rating counts per film.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
SQL constants beside them state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.casts import strict_cast
from marquee.operators.profile import (approx_quantiles, describe_numeric, histogram,
                                       schema_profile)
from marquee.operators.rows import sample_rows
from marquee.operators.ratings import pivot_counts, rating_value_counts as count_ratings, unrated
from marquee.plans.metadata import non_adult
from marquee.plans import similar
from marquee.plans.movies import rating_counts, with_rating_counts
from marquee.plans.refresh import newest
from marquee.queries.common import metadata, ratings
from marquee.queries.matching_reports import movies_core_table
from marquee.sources.catalog import LATER_RATINGS, RATINGS_SCHEMA, read_film_ratings

HISTOGRAM_BINS = 10
SAMPLE_ROWS = 5
SAMPLE_SEED = 42
QUANTILE_ERROR = 0.001

# The rating scale of the log: 0.5 to 5.0 in steps of 0.5, and the count
# columns named after it.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
_RATING_COLUMNS = [(v, "rating_" + str(v).replace(".", "_")) for v in RATING_SCALE]


def ratings_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating-log column with its type and non-null count."""
    return schema_profile(ratings(spark, data_dir))


RATINGS_SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS type, "
    f"count(\"{f.name}\") AS non_null, count(*) AS rows FROM film_ratings"
    for f in RATINGS_SCHEMA.fields)


def ratings_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the
    rating values."""
    return describe_numeric(ratings(spark, data_dir), "rating")


RATINGS_DESCRIBE_SQL = """
SELECT count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std,
       min(rating) AS min, quantile_cont(rating, 0.25) AS q25,
       quantile_cont(rating, 0.5) AS q50, quantile_cont(rating, 0.75) AS q75,
       max(rating) AS max
FROM film_ratings"""


def ratings_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of the rating values, empty bins included."""
    return histogram(ratings(spark, data_dir), "rating", HISTOGRAM_BINS)


RATINGS_HISTOGRAM_SQL = f"""
WITH s AS (SELECT min(rating) AS lo, max(rating) AS hi, count(rating) AS n FROM film_ratings),
b AS (
  SELECT k::INTEGER AS bin, lo + k * ((hi - lo) / {HISTOGRAM_BINS}) AS lower,
         lo + (k + 1) * ((hi - lo) / {HISTOGRAM_BINS}) AS upper, lo, hi
  FROM s, range({HISTOGRAM_BINS}) AS t(k) WHERE n > 0
)
SELECT bin, CASE WHEN lo = hi THEN lo ELSE lower END AS lower,
       CASE WHEN lo = hi THEN lo ELSE upper END AS upper,
       (SELECT count(*) FROM film_ratings r
         WHERE CASE WHEN b.lo = b.hi THEN b.bin = 0 AND r.rating IS NOT NULL
                    ELSE r.rating >= b.lower
                         AND (r.rating < b.upper OR (b.bin = {HISTOGRAM_BINS - 1}
                                                     AND r.rating <= b.hi)) END) AS rows
FROM b"""


def ratings_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the rating values from a mergeable sketch."""
    return approx_quantiles(ratings(spark, data_dir), "rating", (0.25, 0.5, 0.75),
                            QUANTILE_ERROR)


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings by known users per (film, rating value)."""
    return count_ratings(ratings(spark, data_dir))


RATING_VALUE_COUNTS_SQL = """
SELECT movieId, rating, count(userId) AS count FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId, rating"""


def rating_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film with one count column per rating value."""
    counts, values = rating_counts(ratings(spark, data_dir))
    return pivot_counts(counts, values)


RATING_COUNT_PIVOT_SQL = "SELECT movieId, " + ", ".join(
    f"max(CASE WHEN rating = {v} THEN count END) AS {name}" for v, name in _RATING_COLUMNS
) + f" FROM ({RATING_VALUE_COUNTS_SQL}) GROUP BY movieId"


def _metadata_films(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = non_adult(metadata(spark, data_dir))
    return kept.select(strict_cast(F.col("id"), "bigint", "id", required=True)
                       .alias("kaggle_id"), "imdb_id", "title")


def films_with_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-adult metadata film with zero-filled counts per rating."""
    return with_rating_counts(_metadata_films(spark, data_dir), ratings(spark, data_dir))


FILMS_WITH_RATING_COUNTS_SQL = """
WITH m AS (SELECT CAST(id AS BIGINT) AS kaggle_id, imdb_id, title
           FROM film_metadata WHERE adult = 'False'),
p AS (""" + RATING_COUNT_PIVOT_SQL + """)
SELECT m.kaggle_id, m.imdb_id, m.title, """ + ", ".join(
    f"coalesce(p.{name}, 0) AS {name}" for _, name in _RATING_COLUMNS) + """
FROM m LEFT JOIN p ON m.kaggle_id = p.movieId"""


def unrated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-adult metadata films that no known user has rated."""
    return unrated(_metadata_films(spark, data_dir), ratings(spark, data_dir))


UNRATED_FILMS_SQL = """
SELECT DISTINCT CAST(id AS BIGINT) AS kaggle_id FROM film_metadata m
WHERE adult = 'False' AND NOT EXISTS (
  SELECT 1 FROM film_ratings r
  WHERE r.movieId = CAST(m.id AS BIGINT) AND r.rating IS NOT NULL AND r.userId IS NOT NULL)"""


def ratings_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few rating rows drawn at random without replacement."""
    return sample_rows(ratings(spark, data_dir), SAMPLE_ROWS, SAMPLE_SEED)


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film of the film table, the ten films most liked by the same users.  A
    user likes a film whose current rating, over all files, is 4 or more."""
    films = movies_core_table(spark, data_dir).select(F.col("kaggle_id").alias("movieId")).distinct()
    current = newest(read_film_ratings(spark, data_dir, LATER_RATINGS))
    return similar.similar_films(current.where("rating >= 4").join(films, "movieId", "left_semi"))


# Reads the film table's ids from a table ``films (kaggle_id)``.
SIMILAR_FILMS_SQL = """
WITH log AS (
  SELECT * FROM film_ratings UNION ALL SELECT * FROM new_ratings_1
  UNION ALL SELECT * FROM new_ratings_2 UNION ALL SELECT * FROM new_ratings_3),
likes AS (
  SELECT userId, movieId FROM log
  WHERE userId IS NOT NULL AND rating IS NOT NULL AND movieId IN (SELECT kaggle_id FROM films)
  GROUP BY userId, movieId HAVING max((timestamp, rating))[2] >= 4),
users AS (SELECT movieId, count(*) AS n FROM likes GROUP BY movieId),
pairs AS (
  SELECT a.movieId AS film, b.movieId AS other, count(*) AS common_users
  FROM likes a JOIN likes b ON a.userId = b.userId AND a.movieId <> b.movieId
  GROUP BY 1, 2 HAVING count(*) >= 5),
compared AS (
  SELECT *, common_users / (f.n + o.n - common_users) AS similarity
  FROM pairs JOIN users f ON f.movieId = film JOIN users o ON o.movieId = other)
SELECT film AS kaggle_id, row_number() OVER (
         PARTITION BY film ORDER BY similarity DESC, common_users DESC, other) AS rank,
       other AS similar_id, common_users, similarity
FROM compared QUALIFY rank <= 10"""
