"""Joining wiki films with the metadata export and adding rating counts.

Data flow::

    wiki records --clean, dedup--> wiki side  --+
                                                +--join on imdb_id--> pairs
    metadata --non-adult, typed, stored-------> meta side --+
    pairs --drop date conflicts, fill zeros, shape--> 31-column film table
    ratings --count per (film, rating), stored--> counts --pivot--+
    film table --left join on kaggle_id----------------------------------> films with counts

The metadata side is not deduplicated, so a repeated metadata row gives one
pair per copy.  The rating counts are aggregated before they meet the film
table, which keeps the large rating log out of every join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.cells import to_string_array
from marquee.operators.dedup import keep_first_by_key
from marquee.operators.ratings import (attach_rating_counts, distinct_rating_values,
                                       rating_value_counts)
from marquee.operators.reconcile import (date_conflict, drop_flagged,
                                         fill_zero_from_fallback, join_suffixed)
from marquee.operators.records import FIELDS
from marquee.plans.metadata import clean_film_metadata, validated
from marquee.plans.wiki import (SYNONYM_KEYS, TYPED_COLUMNS, film_records,
                                parsed_records, with_imdb_id, with_typed_columns)
from marquee.functions.cells import first_present, json_text
from marquee.session import materialize

# Wiki credit fields of the film table: output name -> record key, after
# synonym merging.  Values become ARRAY<STRING>.
CREDIT_FIELDS = {
    "country": "Country", "distributor": "Distributor", "producers": "Producer(s)",
    "director": "Director", "starring": "Starring", "cinematography": "Cinematography",
    "editors": "Editor(s)", "writers": "Writer(s)", "composers": "Composer(s)",
    "based_on": "Based on",
}

# The film table's columns, in order.
MOVIES_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date",
    "popularity", "vote_average", "vote_count", "genres", "original_language", "overview",
    "spoken_languages", "country", "production_companies", "production_countries",
    "distributor", "producers", "director", "starring", "cinematography", "editors",
    "writers", "composers", "based_on",
]

# The scalar subset of the film table.
MOVIES_CORE_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "wikipedia_url",
    "imdb_link", "runtime", "budget", "revenue", "release_date", "popularity",
    "vote_average", "vote_count", "original_language", "overview",
]

# Metadata columns each shape of the film table reads.
_CORE_META = ["imdb_id", "id", "title", "original_title", "tagline", "runtime",
              "budget", "revenue", "release_date", "popularity", "vote_average",
              "vote_count", "original_language", "overview"]
_FULL_META = _CORE_META + ["belongs_to_collection", "genres", "spoken_languages",
                           "production_companies", "production_countries"]


def _credit_key(target: str) -> list[str]:
    """Record keys to read a merged credit field from, by priority."""
    return SYNONYM_KEYS.get(target, [target])


def wiki_side(records: DataFrame, columns: Sequence[str] = tuple(TYPED_COLUMNS),
              credits: bool = False, language: bool = False,
              companies: bool = False) -> DataFrame:
    """Deduplicated wiki films (``pos``, ``imdb_id`` and the typed
    ``columns`` asked for), stored once.  On request it adds the credit
    arrays, the language cell as JSON text and the production companies as a
    string array.  Only the requested parsers run: columns not asked for are
    pruned before the table is stored."""
    films = with_typed_columns(with_imdb_id(film_records(parsed_records(records))))
    fields = F.col(FIELDS)
    cols = [F.col("pos"), F.col("imdb_id")] + [F.col(c) for c in columns]
    if credits:
        cells = {f"_{n}": first_present(fields, _credit_key(k)) for n, k in CREDIT_FIELDS.items()}
        films = films.withColumns(cells)
        cols += [to_string_array(F.col(f"_{n}")).alias(n) for n in CREDIT_FIELDS]
    if language:
        films = films.withColumn("_language", fields["Language"])
        cols.append(json_text(F.col("_language")).alias("language"))
    if companies:
        films = films.withColumn("_companies",
                                 first_present(fields, SYNONYM_KEYS["Production company(s)"]))
        cols.append(to_string_array(F.col("_companies")).alias("production_company"))
    # One small row per film, read by the join and by every report on the
    # pairs; stored once so filters on parsed values never re-run the parse.
    return materialize(keep_first_by_key(films.select(*cols), "imdb_id", "pos"))


def metadata_side(metadata: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cleaned non-adult metadata restricted to ``columns`` (``id`` becomes
    ``kaggle_id``), stored so every strict conversion has run on every
    kept row before any join filters rows."""
    clean = clean_film_metadata(metadata).select(*columns)
    return validated(clean.withColumnRenamed("id", "kaggle_id"))


def matched_pairs(wiki: DataFrame, meta: DataFrame) -> DataFrame:
    """Every (wiki film, metadata row) pair with equal ``imdb_id``; shared
    column names get ``_wiki`` / ``_kaggle`` suffixes."""
    return join_suffixed(wiki, meta, "imdb_id", ("_wiki", "_kaggle"))


def without_date_conflicts(pairs: DataFrame) -> DataFrame:
    """Drop bad matches: wiki date after 1996-01-01 and metadata date before
    1965-01-01.  Pairs with a missing date stay."""
    return drop_flagged(pairs, date_conflict(F.col("release_date_wiki"),
                                             F.col("release_date_kaggle")))


def kept_pairs(wiki: DataFrame, meta: DataFrame) -> DataFrame:
    """The pairs that the film table is made from."""
    return without_date_conflicts(matched_pairs(wiki, meta))


def reconciled(pairs: DataFrame) -> DataFrame:
    """Resolve the disagreeing fields of kept pairs: metadata wins on title
    and date; zero runtime, budget and revenue fall back to the wiki value."""
    return pairs.select(
        "*",
        fill_zero_from_fallback(F.col("runtime"), F.col("running_time")).alias("runtime_r"),
        fill_zero_from_fallback(F.col("budget_kaggle"), F.col("budget_wiki")).alias("budget_r"),
        fill_zero_from_fallback(F.col("revenue"), F.col("box_office")).alias("revenue_r"),
    ).select(
        "*", F.col("title_kaggle").alias("title_r"), F.col("url").alias("wikipedia_url"),
        F.col("release_date_kaggle").alias("release_date_r"))


def _shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    resolved = {"title": "title_r", "runtime": "runtime_r", "budget": "budget_r",
                "revenue": "revenue_r", "release_date": "release_date_r"}
    return df.select(*[F.col(resolved.get(c, c)).alias(c) for c in columns])


def movies_core_table(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """The reconciled film table's scalar columns (:data:`MOVIES_CORE_COLUMNS`)."""
    pairs = matched_pairs(wiki_side(records), metadata_side(metadata, _CORE_META))
    return _shape(reconciled(without_date_conflicts(pairs)), MOVIES_CORE_COLUMNS)


def movies_table(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """The 31-column film table (:data:`MOVIES_COLUMNS`): metadata wins on
    title, date, language and companies; the wiki fills zero runtime, budget
    and revenue and contributes links and credits as string arrays."""
    pairs = matched_pairs(wiki_side(records, credits=True),
                          metadata_side(metadata, _FULL_META))
    return _shape(reconciled(without_date_conflicts(pairs)), MOVIES_COLUMNS)


def rating_counts(ratings: DataFrame,
                  values: Sequence[float] | None = None) -> tuple[DataFrame, list[float]]:
    """Per-(film, rating) counts, stored once, and the rating values that
    become count columns: ``values`` when given (a known rating scale), else
    the distinct values found.  The counts are tiny next to the log; storing
    them lets the value discovery and the pivot share one scan of it."""
    counts = materialize(rating_value_counts(ratings), "rating-counts")
    found = sorted(float(v) for v in values) if values is not None \
        else distinct_rating_values(counts)
    return counts, found


def with_rating_counts(films: DataFrame, ratings: DataFrame, film_key: str = "kaggle_id",
                       values: Sequence[float] | None = None) -> DataFrame:
    """Every film row plus one zero-filled count column per rating value
    (``values``, or the distinct values of the log)."""
    counts, found = rating_counts(ratings, values)
    return attach_rating_counts(films, counts, found, film_key=film_key)
