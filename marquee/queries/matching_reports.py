"""Matching wiki films with metadata rows: pair reports, source
comparisons, and the reconciled film tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.profile import constant_columns, value_counts
from marquee.operators.reconcile import (columns_differ, crosstab_years, date_conflict,
                                         density_table, fill_zero_from_fallback as fill_zero,
                                         is_missing)
from marquee.plans import film_details as details
from marquee.plans import movies as plan
from marquee.queries.common import metadata, ratings, wiki
from marquee.queries.wiki_reports import _FILM_FILTER_SQL, _IMDB_ID_SQL

# Cell width of the money comparison tables: ten million dollars.
MONEY_CELL = 10_000_000
# Box office at or above this is left out of the revenue comparison.
BOX_OFFICE_TRIM = 1_000_000_000

_PAIR_COLUMNS = ["pos", "imdb_id", "kaggle_id", "title_wiki", "title_kaggle"]


def _pairs(spark: SparkSession, data_dir: str, meta_columns: list[str],
           wiki_columns: list[str], **wiki_options) -> DataFrame:
    wiki_side = plan.wiki_side(wiki(spark, data_dir), wiki_columns, **wiki_options)
    meta_side = plan.metadata_side(metadata(spark, data_dir), meta_columns)
    return plan.matched_pairs(wiki_side, meta_side)


def wiki_metadata_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a deduplicated wiki film and a non-adult metadata row
    with the same film-database id."""
    return _pairs(spark, data_dir, ["imdb_id", "id", "title"], ["title"]).select(*_PAIR_COLUMNS)


_PAIRS_SQL = f"""
WITH films AS (
  SELECT pos, {_IMDB_ID_SQL} AS imdb_id,
         CASE WHEN json_type(record, '$.title') = 'VARCHAR'
              THEN json_extract_string(record, '$.title') END AS title_wiki
  FROM wiki_records WHERE {_FILM_FILTER_SQL}
),
kept AS (SELECT * FROM films WHERE pos IN (SELECT min(pos) FROM films GROUP BY imdb_id)),
meta AS (SELECT imdb_id, CAST(id AS BIGINT) AS kaggle_id, title AS title_kaggle
         FROM film_metadata WHERE adult = 'False')
SELECT k.pos, k.imdb_id, m.kaggle_id, k.title_wiki, m.title_kaggle
FROM kept k JOIN meta m ON k.imdb_id = m.imdb_id"""

WIKI_METADATA_JOIN_SQL = _PAIRS_SQL


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose titles are not the same string (null counts as different)."""
    pairs = wiki_metadata_join(spark, data_dir)
    return pairs.where(columns_differ(F.col("title_wiki"), F.col("title_kaggle")))


TITLE_MISMATCHES_SQL = f"""
SELECT * FROM ({_PAIRS_SQL}) WHERE title_wiki IS DISTINCT FROM title_kaggle
   OR title_wiki IS NULL"""


def joined_missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose metadata title is null or empty."""
    pairs = wiki_metadata_join(spark, data_dir)
    return (pairs.where(is_missing(F.col("title_kaggle")))
            .select("pos", "imdb_id", "kaggle_id", "title_wiki"))


JOINED_MISSING_TITLES_SQL = f"""
SELECT pos, imdb_id, kaggle_id, title_wiki FROM ({_PAIRS_SQL})
WHERE title_kaggle IS NULL OR title_kaggle = ''"""


def _dated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pairs(spark, data_dir, ["imdb_id", "id", "release_date"], ["release_date"])


def release_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad matches: wiki date after 1996-01-01, metadata date before 1965."""
    pairs = _dated_pairs(spark, data_dir)
    return (pairs.where(date_conflict(F.col("release_date_wiki"), F.col("release_date_kaggle")))
            .select("pos", "imdb_id", "kaggle_id", "release_date_wiki", "release_date_kaggle"))


def drop_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs left after removing the bad matches; missing dates stay."""
    return plan.without_date_conflicts(_dated_pairs(spark, data_dir)).select(
        "pos", "imdb_id", "kaggle_id")


def date_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per (wiki release year, metadata release year)."""
    pairs = _dated_pairs(spark, data_dir)
    return crosstab_years(pairs, F.col("release_date_wiki"), F.col("release_date_kaggle"),
                          "year_wiki", "year_kaggle")


def budget_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of (wiki budget, metadata budget) pairs in $10M cells,
    missing values as zero."""
    pairs = _pairs(spark, data_dir, ["imdb_id", "id", "budget"], ["budget"])
    return density_table(pairs, F.coalesce(F.col("budget_wiki"), F.lit(0.0)),
                         F.col("budget_kaggle").cast("double"), MONEY_CELL,
                         "budget_wiki_cell", "budget_kaggle_cell")


def box_office_revenue_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of (box office, revenue) pairs in $10M cells, box office of a
    billion or more (or missing) trimmed, missing revenue as zero."""
    pairs = _pairs(spark, data_dir, ["imdb_id", "id", "revenue"], ["box_office"])
    trimmed = pairs.where(F.col("box_office") < F.lit(float(BOX_OFFICE_TRIM)))
    return density_table(trimmed, F.col("box_office"),
                         F.coalesce(F.col("revenue"), F.lit(0.0)), MONEY_CELL,
                         "box_office_cell", "revenue_cell")


def fill_zero_from_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime, budget and revenue per pair: metadata unless exactly 0, then
    the wiki value."""
    pairs = _pairs(spark, data_dir, ["imdb_id", "id", "runtime", "budget", "revenue"],
                   ["running_time", "budget", "box_office"])
    return pairs.select(
        "pos", "imdb_id", "kaggle_id",
        fill_zero(F.col("runtime"), F.col("running_time")).alias("runtime"),
        fill_zero(F.col("budget_kaggle"), F.col("budget_wiki")).alias("budget"),
        fill_zero(F.col("revenue"), F.col("box_office")).alias("revenue"))


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the wiki language cell over kept pairs; a list is one
    ordered value."""
    pairs = _pairs(spark, data_dir, ["imdb_id", "id", "release_date"], ["release_date"],
                   language=True)
    kept = plan.without_date_conflicts(pairs)
    return value_counts(kept, "language", count_name="pairs")


def original_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the metadata original-language code over kept pairs."""
    pairs = _pairs(spark, data_dir, ["imdb_id", "id", "release_date", "original_language"],
                   ["release_date"])
    kept = plan.without_date_conflicts(pairs)
    return value_counts(kept, "original_language", count_name="pairs")


def movies_core_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reconciled film table's scalar columns."""
    return plan.movies_core_table(wiki(spark, data_dir), metadata(spark, data_dir))


def movies_core_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core film rows (ids only) with zero-filled counts per rating value."""
    core = movies_core_table(spark, data_dir).select("imdb_id", "kaggle_id")
    return plan.with_rating_counts(core, ratings(spark, data_dir))


def movies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column reconciled film table."""
    return plan.movies_table(wiki(spark, data_dir), metadata(spark, data_dir))


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film, role and name, so that people can be searched."""
    return details.film_credits(wiki(spark, data_dir), metadata(spark, data_dir))


def genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films, ratings and mean rating per genre of the film table."""
    return details.genre_ratings(wiki(spark, data_dir), metadata(spark, data_dir),
                                 ratings(spark, data_dir))


def wiki_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each raw record reached the film table, and what dropped it if not."""
    return details.record_outcomes(wiki(spark, data_dir), metadata(spark, data_dir))


def link_films_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost wiki films and the metadata film of the same title and year."""
    return details.link_by_title(wiki(spark, data_dir), metadata(spark, data_dir))


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31-column film table with zero-filled counts per rating value."""
    return plan.with_rating_counts(movies_table(spark, data_dir), ratings(spark, data_dir))


def missing_wiki_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs kept after the date check whose wiki release date is missing
    (these survive the check because nothing can be compared)."""
    kept = plan.without_date_conflicts(_dated_pairs(spark, data_dir))
    return (kept.where(F.col("release_date_wiki").isNull())
            .select("pos", "imdb_id", "kaggle_id", "release_date_kaggle"))


def production_company_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sources' production companies for kept pairs, to decide which
    source the film table keeps (the metadata's, for its structure)."""
    wiki_side = plan.wiki_side(wiki(spark, data_dir), ["release_date"], companies=True)
    meta_side = plan.metadata_side(metadata(spark, data_dir),
                                   ["imdb_id", "id", "release_date", "production_companies"])
    kept = plan.without_date_conflicts(plan.matched_pairs(wiki_side, meta_side))
    return kept.select("pos", "imdb_id", "kaggle_id",
                       F.col("production_company").alias("production_companies_wiki"),
                       F.col("production_companies").alias("production_companies_kaggle"))


def movies_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the film table holding one value in every row (null
    counting as a value); arrays compare as whole ordered lists."""
    films = movies_table(spark, data_dir)
    as_text = films.select(*[F.to_json(F.col(c)).alias(c) if t.startswith("array") else F.col(c)
                             for c, t in films.dtypes])
    return constant_columns(as_text)


def movies_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of the metadata video flag over kept pairs, nulls included."""
    pairs = _pairs(spark, data_dir, ["imdb_id", "id", "release_date", "video"],
                   ["release_date"])
    kept = plan.without_date_conflicts(pairs)
    return value_counts(kept, "video", count_name="pairs")


def box_office_revenue_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of (box office, revenue) over all pairs, missing values as
    zero and nothing trimmed: the view that shows the outliers."""
    pairs = _pairs(spark, data_dir, ["imdb_id", "id", "revenue"], ["box_office"])
    return density_table(pairs, F.coalesce(F.col("box_office"), F.lit(0.0)),
                         F.coalesce(F.col("revenue"), F.lit(0.0)), MONEY_CELL,
                         "box_office_cell", "revenue_cell")
