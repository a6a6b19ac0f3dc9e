"""Reports over the raw infobox records: structure, keys and deduplication.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
Where a report can be stated in plain SQL over the raw tables, the SQL sits
beside it as a constant; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.cells import flatten_cell, json_kind
from marquee.operators.dedup import dedup_row_counts, fetch_firsts, keep_first_by_key
from marquee.operators.records import (FIELDS, fold_keys_to_map, key_coverage,
                                       parse_records, record_keys, resolve_synonyms)
from marquee.operators.rows import head_rows, slice_rows, tail_rows
from marquee.plans.wiki import (ALT_TITLE_KEYS, BOX_OFFICE_KEY, BUDGET_KEY,
                                SPARSE_NULL_SHARE, SYNONYM_FIELD_NAMES, SYNONYM_KEYS,
                                film_records, with_imdb_id)
from marquee.queries.common import wiki
from marquee.session import materialize

HEAD_ROWS = 5
TAIL_ROWS = 5
SLICE_START, SLICE_STOP = 3600, 3605

# Keys whose free text the parsers read.
FREE_TEXT_KEYS = [BOX_OFFICE_KEY, BUDGET_KEY, "Release date", "Running time"]


def wiki_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first records in file order."""
    return head_rows(wiki(spark, data_dir), HEAD_ROWS)


WIKI_HEAD_ROWS_SQL = f"SELECT pos, record FROM wiki_records ORDER BY pos LIMIT {HEAD_ROWS}"


def wiki_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last records in file order, presented in ascending order."""
    return tail_rows(wiki(spark, data_dir), TAIL_ROWS)


WIKI_TAIL_ROWS_SQL = f"""
SELECT pos, record FROM (
  SELECT pos, record FROM wiki_records ORDER BY pos DESC LIMIT {TAIL_ROWS}
) ORDER BY pos"""


def wiki_slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records ranked 3600 to 3604 in file order."""
    return slice_rows(wiki(spark, data_dir), SLICE_START, SLICE_STOP)


WIKI_SLICE_ROWS_SQL = f"""
SELECT pos, record FROM wiki_records ORDER BY pos
LIMIT {SLICE_STOP - SLICE_START} OFFSET {SLICE_START}"""


def wiki_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's keys, sorted by code point; null for non-objects."""
    parsed = parse_records(wiki(spark, data_dir), keep_non_objects=True)
    return record_keys(parsed).select("pos", "keys")


def wiki_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key over all records: records holding it and holding non-null."""
    return key_coverage(parse_records(wiki(spark, data_dir)))


# Key presence is read from the key list, so a key holding null counts.
WIKI_KEY_COVERAGE_SQL = """
WITH k AS (
  SELECT record, unnest(json_keys(record)) AS key
  FROM wiki_records WHERE json_type(record) = 'OBJECT'
)
SELECT key, count(*) AS records,
       count_if(json_type(json_extract(record, '$."' || key || '"')) <> 'NULL') AS non_null
FROM k GROUP BY key"""


def film_record_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that describe a film: a director key, a link, no episodes."""
    return film_records(parse_records(wiki(spark, data_dir))).select("pos", "record")


_FILM_FILTER_SQL = """
json_type(record) = 'OBJECT'
AND (list_contains(json_keys(record), 'Director')
     OR list_contains(json_keys(record), 'Directed by'))
AND list_contains(json_keys(record), 'imdb_link')
AND NOT list_contains(json_keys(record), 'No. of episodes')"""

FILM_RECORD_FILTER_SQL = f"SELECT pos, record FROM wiki_records WHERE {_FILM_FILTER_SQL}"


def alt_titles_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alternative-title keys of each record folded into one map."""
    parsed = parse_records(wiki(spark, data_dir))
    return fold_keys_to_map(parsed, ALT_TITLE_KEYS, "alt_titles").select("pos", "alt_titles")


def synonym_key_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merged fields of each record as JSON text, by key priority."""
    parsed = parse_records(wiki(spark, data_dir))
    synonyms = {name: SYNONYM_KEYS[target] for name, target in SYNONYM_FIELD_NAMES.items()}
    return resolve_synonyms(parsed, synonyms).select("pos", *SYNONYM_FIELD_NAMES)


def wiki_imdb_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film-database id of every record's link (null when absent)."""
    parsed = parse_records(wiki(spark, data_dir), keep_non_objects=True)
    return with_imdb_id(parsed).select("pos", "imdb_id")


_IMDB_ID_SQL = """
CASE WHEN json_type(record) = 'OBJECT' AND json_type(record, '$.imdb_link') = 'VARCHAR'
     THEN nullif(regexp_extract(json_extract_string(record, '$.imdb_link'), 'tt[0-9]{7}'), '')
END"""

WIKI_IMDB_IDS_SQL = f"SELECT pos, {_IMDB_ID_SQL} AS imdb_id FROM wiki_records"


def _films_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_imdb_id(film_records(parse_records(wiki(spark, data_dir))))


def wiki_keep_first_by_imdb(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first film record per film-database id in file order."""
    ids = _films_with_ids(spark, data_dir).select("pos", "imdb_id")
    return fetch_firsts(wiki(spark, data_dir), ids, "imdb_id", "pos").select("pos", "imdb_id", "record")


_KEPT_FILMS_SQL = f"""
WITH films AS (
  SELECT pos, {_IMDB_ID_SQL} AS imdb_id, record FROM wiki_records WHERE {_FILM_FILTER_SQL}
)
SELECT pos, imdb_id, record FROM films
WHERE pos IN (SELECT min(pos) FROM films GROUP BY imdb_id)"""

WIKI_KEEP_FIRST_BY_IMDB_SQL = _KEPT_FILMS_SQL


def wiki_dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records before and after keeping one per id."""
    return dedup_row_counts(_films_with_ids(spark, data_dir), "imdb_id")


WIKI_DEDUP_COUNTS_SQL = f"""
WITH films AS (
  SELECT {_IMDB_ID_SQL} AS imdb_id FROM wiki_records WHERE {_FILM_FILTER_SQL}
)
SELECT count(*) AS rows_before,
       count(DISTINCT imdb_id) + max(CASE WHEN imdb_id IS NULL THEN 1 ELSE 0 END) AS rows_after,
       count(*) - (count(DISTINCT imdb_id) + max(CASE WHEN imdb_id IS NULL THEN 1 ELSE 0 END))
         AS removed
FROM films"""


def _kept_key_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    films = _films_with_ids(spark, data_dir).drop("record")
    kept = materialize(keep_first_by_key(films, "imdb_id", "pos"))
    rows = kept.count()
    coverage = key_coverage(kept)
    return coverage.select("key", (F.lit(rows) - F.col("non_null")).alias("nulls"),
                           F.lit(rows).cast("bigint").alias("rows"))


def wiki_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw key of the deduplicated films: records lacking it or null."""
    return _kept_key_nulls(spark, data_dir)


WIKI_NULL_COUNTS_SQL = f"""
WITH kept AS ({_KEPT_FILMS_SQL}),
n AS (SELECT count(*) AS rows FROM kept),
k AS (SELECT record, unnest(json_keys(record)) AS key FROM kept)
SELECT key,
       (SELECT rows FROM n)
         - count_if(json_type(json_extract(record, '$."' || key || '"')) <> 'NULL') AS nulls,
       (SELECT rows FROM n) AS rows
FROM k GROUP BY key"""


def wiki_sparse_key_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the deduplicated films null in under 90% of them."""
    nulls = _kept_key_nulls(spark, data_dir)
    return (nulls.where(F.col("nulls") < F.lit(SPARSE_NULL_SHARE) * F.col("rows"))
            .select("key", "nulls"))


WIKI_SPARSE_KEY_PRUNE_SQL = f"""
SELECT key, nulls FROM ({WIKI_NULL_COUNTS_SQL}) WHERE nulls < {SPARSE_NULL_SHARE} * rows"""


def wiki_non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-office values that are neither null nor a JSON string."""
    parsed = parse_records(wiki(spark, data_dir))
    value = F.col(FIELDS)[BOX_OFFICE_KEY]
    kind = json_kind(value)
    return (parsed.where(kind.isNotNull() & ~kind.isin("null", "string"))
            .select("pos", F.to_json(value).alias("value"), kind.alias("value_type")))


WIKI_NON_STRING_CELLS_SQL = """
SELECT pos, json_extract(record, '$."Box office"')::VARCHAR AS value,
       CASE WHEN json_type(record, '$."Box office"') = 'ARRAY' THEN 'array'
            WHEN json_type(record, '$."Box office"') = 'OBJECT' THEN 'object'
            WHEN json_type(record, '$."Box office"') = 'BOOLEAN' THEN 'boolean'
            ELSE 'number' END AS value_type
FROM wiki_records
WHERE json_type(record) = 'OBJECT'
  AND json_type(record, '$."Box office"') NOT IN ('NULL', 'VARCHAR')"""


def flatten_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four free-text fields of each record rendered as single strings."""
    parsed = parse_records(wiki(spark, data_dir))
    fields = F.col(FIELDS)
    cells = F.array(*[F.struct(F.lit(k).alias("key"), flatten_cell(fields[k]).alias("text"))
                      for k in FREE_TEXT_KEYS])
    return (parsed.select("pos", F.inline(cells))
            .where(F.col("text").isNotNull()))


def wiki_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film-database ids (null included) carried by more than one film
    record: the copies that keep-first deduplication removes, with the
    position that is kept."""
    films = _films_with_ids(spark, data_dir)
    counts = films.groupBy("imdb_id").agg(F.count(F.lit(1)).alias("records"),
                                          F.min("pos").alias("kept_pos"))
    return counts.where(F.col("records") > 1)


WIKI_REPEATED_IDS_SQL = f"""
WITH films AS (
  SELECT pos, {_IMDB_ID_SQL} AS imdb_id FROM wiki_records WHERE {_FILM_FILTER_SQL}
)
SELECT imdb_id, count(*) AS records, min(pos) AS kept_pos FROM films
GROUP BY imdb_id HAVING count(*) > 1"""
