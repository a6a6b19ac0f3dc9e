"""Loading jobs: the ratings table, load metrics, the full ETL and its
refresh, and the streaming loads of the rating log.

Each function takes ``(spark, data_dir)``, writes into a fresh folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``), and
returns what it wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.etl import parquet_targets, ratings_for_load, report_frame, run_etl as etl
from marquee.plans.refresh import merge_user_ratings, merged_counts
from marquee.queries.common import metadata, ratings, wiki
from marquee.queries.matching_reports import movies_core_table
from marquee.queries.ratings_reports import RATING_VALUE_COUNTS_SQL
from marquee.session import materialize, new_work_dir
from marquee.sinks.tables import LoadReport, TableTarget, load_table, read_target
from marquee.sinks.versions import current_version
from marquee.sources.catalog import (FILM_RATINGS, LATER_RATINGS, RATINGS_SCHEMA, read_film_ratings,
                                     table_path)
from marquee.streaming.charts import current_charts, start_monthly_charts
from marquee.streaming.ratings_stream import (rating_file_stream, start_rating_counts,
                                              start_ratings_load)

# Matches the table whether it is one file or a folder of part files.
_RATINGS_SOURCE = FILM_RATINGS + ".parquet*"


def _load_ratings(spark: SparkSession, data_dir: str) -> tuple[TableTarget, LoadReport]:
    target = TableTarget(path=new_work_dir(spark, "ratings-load") + "/ratings")
    report = load_table(ratings_for_load(ratings(spark, data_dir)), target, mode="append")
    return target, report


def load_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole rating log into a new ratings table (timestamps
    converted to UTC) and return the table's rows."""
    target, _ = _load_ratings(spark, data_dir)
    return spark.read.parquet(target.path)


# The ratings table as SQL: every row, epoch seconds as a UTC timestamp.
LOAD_RATINGS_TABLE_SQL = """
SELECT userId, movieId, rating, make_timestamp(timestamp * 1000000) AS timestamp
FROM film_ratings"""


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written and elapsed seconds of one ratings load."""
    _, report = _load_ratings(spark, data_dir)
    return spark.createDataFrame([(report.rows_loaded, report.elapsed_seconds)],
                                 "rows_loaded bigint, elapsed_seconds double")


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, transform and load the film catalogue into new tables;
    returns one report row per loaded table."""
    targets = parquet_targets(new_work_dir(spark, "catalog"))
    reports = etl(wiki(spark, data_dir), metadata(spark, data_dir),
                  ratings(spark, data_dir), targets)
    return report_frame(spark, reports)


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue, then run the whole job again on the source files
    with ``overwrite`` so the tables are replaced, not doubled; returns the
    second run's report rows (their counts equal the first run's)."""
    targets = parquet_targets(new_work_dir(spark, "catalog"))

    def load(mode: str) -> list[LoadReport]:
        # Read anew each time, so that files added since the last load count.
        return etl(wiki(spark, data_dir), metadata(spark, data_dir), ratings(spark, data_dir),
                   targets, mode=mode)

    load("errorifexists")
    reports = load("overwrite")
    return report_frame(spark, reports)


def rating_load_refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue, refresh it when three more rating files have arrived,
    and count each table's rows after both: a refresh replaces, and adds nothing
    twice."""
    targets = parquet_targets(new_work_dir(spark, "catalog"))

    def rows_after(mode: str, later: tuple[str, ...]) -> dict[str, int]:
        etl(wiki(spark, data_dir), metadata(spark, data_dir),
            read_film_ratings(spark, data_dir, later), targets, mode=mode)
        return {name: read_target(spark, target).count() for name, target in targets.items()}

    first = rows_after("errorifexists", ())
    second = rows_after("overwrite", LATER_RATINGS)
    return spark.createDataFrame([(name, first[name], second[name]) for name in targets],
                                 "table_name string, rows_after_load bigint, rows_after_refresh bigint")


def latest_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each film, after the rating log and the three
    later files have been merged one by one."""
    root = new_work_dir(spark, "current-ratings")
    for name in (FILM_RATINGS, *LATER_RATINGS):
        arrived = spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, name))
        current = merge_user_ratings(spark, root, arrived)
    return ratings_for_load(current)


# Of equally new ratings the highest counts.
LATEST_USER_RATINGS_SQL = """
SELECT userId, movieId, max(rating) AS rating, make_timestamp(timestamp * 1000000) AS timestamp
FROM (
  SELECT *, max(timestamp) OVER (PARTITION BY userId, movieId) AS newest FROM (
    SELECT * FROM film_ratings UNION ALL SELECT * FROM new_ratings_1
    UNION ALL SELECT * FROM new_ratings_2 UNION ALL SELECT * FROM new_ratings_3)
  WHERE userId IS NOT NULL AND rating IS NOT NULL
) WHERE timestamp = newest GROUP BY userId, movieId, timestamp"""


def ratings_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating files of ``data_dir`` as a stream into a new ratings
    table and return the table's rows."""
    work = new_work_dir(spark, "ratings-stream")
    stream = rating_file_stream(spark, f"{data_dir}/{_RATINGS_SOURCE}")
    query = start_ratings_load(stream, work + "/ratings", work + "/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(work + "/ratings")


RATINGS_STREAM_LOAD_SQL = LOAD_RATINGS_TABLE_SQL


def stream_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-(film, rating) counts over the rating files of
    ``data_dir`` read as a stream; returns the count table."""
    work = new_work_dir(spark, "rating-counts")
    stream = rating_file_stream(spark, f"{data_dir}/{_RATINGS_SOURCE}")
    query = start_rating_counts(stream, work + "/counts", work + "/checkpoint")
    query.awaitTermination()
    return merged_counts(spark, current_version(spark, work + "/counts"))


STREAM_RATING_COUNTS_SQL = RATING_VALUE_COUNTS_SQL


def monthly_film_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most rated films of each month, after the rating log and the later
    files have been read as one stream.  Only films of the film table count."""
    work = new_work_dir(spark, "monthly-charts")
    films = materialize(movies_core_table(spark, data_dir).select("kaggle_id").distinct(), "chart-films")
    stream = rating_file_stream(spark, f"{data_dir}/{{{','.join((FILM_RATINGS, *LATER_RATINGS))}}}.parquet*")
    start_monthly_charts(stream, films, work + "/charts", work + "/checkpoint").awaitTermination()
    return current_charts(spark, work + "/charts")


# Reads the film table's ids from a table ``films (kaggle_id)``.
MONTHLY_FILM_CHARTS_SQL = """
WITH log AS (
  SELECT * FROM film_ratings UNION ALL SELECT * FROM new_ratings_1
  UNION ALL SELECT * FROM new_ratings_2 UNION ALL SELECT * FROM new_ratings_3)
SELECT CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month,
       row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, movieId) AS rank,
       movieId AS kaggle_id, count(*) AS ratings, avg(rating) AS mean_rating
FROM log WHERE userId IS NOT NULL AND rating IS NOT NULL AND movieId IN (SELECT kaggle_id FROM films)
GROUP BY month, movieId QUALIFY rank <= 10"""
