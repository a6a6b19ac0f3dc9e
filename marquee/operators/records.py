"""Operators over ragged JSON records.

A record table has a ``pos`` column (file order) and a ``fields`` column of
type ``MAP<STRING, VARIANT>`` produced by :func:`parse_records`.  Keys are
compared exactly: case, inner and trailing blanks and accents matter.  Keys
stay map keys until :func:`widen_records` promotes them to columns, because
keys such as 'Release Date' and 'Release date' would collide as
case-insensitive column names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.cells import (RECORD_TYPE, first_present, is_json_null, json_text,
                                     last_entry_per_key)

FIELDS = "fields"


def parse_records(df: DataFrame, record_col: str = "record",
                  keep_non_objects: bool = False) -> DataFrame:
    """Add ``fields``, the record parsed as a JSON object.

    Rows whose text is not a JSON object are dropped unless
    ``keep_non_objects``, in which case ``fields`` is null for them.

    The parse runs in a one-row generator step.  Filters on the parsed map
    (key presence, derived ids, parsed dates) then stay above it and read the
    parsed value; pushed below a plain projection, each condition would parse
    the JSON text again.
    """
    others = [F.col(f"`{c}`") for c in df.columns]
    parsed = df.select(F.inline(F.array(F.struct(
        *others, F.from_json(F.col(record_col), RECORD_TYPE).alias(FIELDS)))))
    # A key written twice in one object keeps its last value.  This step is a
    # generator too, so it runs once per row on the parsed column and filters
    # never copy it into their conditions.
    out = parsed.select(F.inline(F.array(F.struct(
        *others, last_entry_per_key(F.col(FIELDS)).alias(FIELDS)))))
    return out if keep_non_objects else out.where(F.col(FIELDS).isNotNull())


def has_key(key: str, fields: str = FIELDS) -> Column:
    """Whether the record holds ``key`` (a JSON null value counts)."""
    return F.map_contains_key(F.col(fields), key)


def filter_key_presence(df: DataFrame, any_of: Sequence[str] = (),
                        all_of: Sequence[str] = (), none_of: Sequence[str] = (),
                        fields: str = FIELDS) -> DataFrame:
    """Keep records holding at least one key of ``any_of``, every key of
    ``all_of`` and no key of ``none_of``.  Only presence counts."""
    cond = F.lit(True)
    if any_of:
        any_cond = F.lit(False)
        for key in any_of:
            any_cond = any_cond | has_key(key, fields)
        cond = cond & any_cond
    for key in all_of:
        cond = cond & has_key(key, fields)
    for key in none_of:
        cond = cond & ~has_key(key, fields)
    return df.where(cond)


def fold_keys_to_map(df: DataFrame, keys: Sequence[str], target: str,
                     fields: str = FIELDS) -> DataFrame:
    """Move ``keys`` out of the record into one ``MAP<STRING, STRING>``
    column ``target`` holding each value's JSON text (JSON null -> null).

    ``target`` is null, never an empty map, when the record holds none of the
    keys.  The keys are removed from ``fields``.
    """
    wanted = F.array(*[F.lit(k) for k in keys])
    folded = F.map_filter(F.col(fields), lambda k, _: F.array_contains(wanted, k))
    as_text = F.transform_values(folded, lambda _, v: json_text(v))
    rest = F.map_filter(F.col(fields), lambda k, _: ~F.array_contains(wanted, k))
    return (df.withColumn(target, F.when(F.size(folded) > 0, as_text))
              .withColumn(fields, rest))


def merge_synonym_keys(df: DataFrame, synonyms: Mapping[str, Sequence[str]],
                       fields: str = FIELDS) -> DataFrame:
    """Resolve synonym keys onto target keys inside the record map.

    ``synonyms`` maps each target key to its keys in priority order (highest
    first; the target key itself is normally last).  The first key present
    wins, even when it holds JSON null.  All listed keys are removed and the
    target key is set when any of them was present.
    """
    record = F.col(fields)
    listed = [k for keys in synonyms.values() for k in keys] + list(synonyms)
    drop = F.array(*[F.lit(k) for k in dict.fromkeys(listed)])
    rest = F.map_filter(record, lambda k, _: ~F.array_contains(drop, k))
    merged_entries = []
    for target, keys in synonyms.items():
        present = F.lit(False)
        for key in keys:
            present = present | F.map_contains_key(record, key)
        merged_entries.append(F.when(present, F.struct(F.lit(target).alias("key"),
                                                       first_present(record, list(keys))
                                                       .alias("value"))))
    merged = F.map_from_entries(F.filter(F.array(*merged_entries), lambda e: e.isNotNull()))
    return df.withColumn(fields, F.map_concat(rest, merged))


def resolve_synonyms(df: DataFrame, synonyms: Mapping[str, Sequence[str]],
                     fields: str = FIELDS) -> DataFrame:
    """One JSON-text column per target of ``synonyms`` (column named as the
    mapping key), taken from the first present key in priority order."""
    record = F.col(fields)
    return df.withColumns({name: json_text(first_present(record, list(keys)))
                           for name, keys in synonyms.items()})


def record_keys(df: DataFrame, fields: str = FIELDS) -> DataFrame:
    """``keys``: the record's keys, each once, sorted by code point
    (null when the record is not an object)."""
    return df.withColumn("keys", F.array_sort(F.array_distinct(F.map_keys(F.col(fields)))))


def key_coverage(df: DataFrame, fields: str = FIELDS) -> DataFrame:
    """Per distinct key: ``records`` holding it and ``non_null`` holding a
    value other than JSON null.  Aggregated in parallel with partial
    aggregation, so a key present in every record costs no skew."""
    entries = df.select(F.explode(F.col(fields)).alias("key", "value"))
    return (entries.groupBy("key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(~is_json_null(F.col("value"))).alias("non_null")))


def widen_records(df: DataFrame, keys: Sequence[str],
                  names: Mapping[str, str] | None = None,
                  fields: str = FIELDS) -> DataFrame:
    """Promote record keys to VARIANT columns; an absent key or JSON null
    gives SQL null.  ``names`` renames keys to column names."""
    names = names or {}
    record = F.col(fields)
    cols = {names.get(k, k): F.when(~is_json_null(record[k]), record[k]) for k in keys}
    return df.withColumns(cols).drop(fields)


def distinct_keys(df: DataFrame, fields: str = FIELDS) -> list[str]:
    """The distinct record keys, sorted.  The key set is schema-sized: it
    becomes the column set of the widened table."""
    rows = (df.select(F.explode(F.map_keys(F.col(fields))).alias("key"))
            .distinct().collect())
    return sorted(r["key"] for r in rows)


def records_to_table(df: DataFrame, names: Mapping[str, str] | None = None,
                     fields: str = FIELDS) -> DataFrame:
    """Widen records to a table: one VARIANT column per distinct key found in
    any record (absent key or JSON null -> SQL null), keys renamed by
    ``names``.  The key set, discovered with one distributed aggregation,
    becomes the schema, so this suits sources whose key set is bounded; for
    open-ended keys, prune rare keys on the executors first (as the clean
    wiki table does) and widen the rest with :func:`widen_records`."""
    return widen_records(df, distinct_keys(df, fields), names, fields)
