"""Cleaning encyclopedia infobox records into typed film rows.

The steps, all lazy DataFrame transformations:

1. parse each record into a key -> variant map (non-objects are dropped);
2. keep film records: a director key, a film-database link, no episode count;
3. fold the alternative-title keys into one map and merge synonym keys;
4. extract the film-database id and keep the first record per id in file
   order (records without an id form one group);
5. parse box office, budget, release date and running time from free text;
6. for the wide table, drop keys that are null in 90% or more of the films.

Typed values are computed per record *before* deduplication, so the
deduplication join only moves a few small columns, never the raw JSON.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.cells import (extract_imdb_id, first_present, flatten_cell,
                                     is_json_null, json_string)
from marquee.functions.text import (clean_budget_text, collapse_money_range,
                                    parse_money, parse_release_date, parse_running_time)
from marquee.operators.dedup import keep_first_by_key
from marquee.operators.records import (FIELDS, filter_key_presence, fold_keys_to_map,
                                       key_coverage, merge_synonym_keys, parse_records,
                                       widen_records)
from marquee.session import materialize

# Keys that hold an alternative title of the film; folded into one map.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul",
    "Hebrew", "Hepburn", "Japanese", "Literally", "Mandarin",
    "McCune-Reischauer", "Original title", "Polish", "Revised Romanization",
    "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
]

# Synonym keys per target key, highest priority first; the target's own key
# comes last.  The first key present in a record wins, even when it is null.
SYNONYM_KEYS = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by",
                  "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ",
                              "Production company(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}

# Plain column names for the merged fields.
SYNONYM_FIELD_NAMES = {
    "writers": "Writer(s)", "release_date": "Release date", "producers": "Producer(s)",
    "composers": "Composer(s)", "production_companies": "Production company(s)",
    "country": "Country", "director": "Director", "distributor": "Distributor",
    "editors": "Editor(s)", "running_time": "Running time",
}

# A record describes a film when it has one of these director keys, a link
# and no episode count.
DIRECTOR_KEYS = ["Director", "Directed by"]
LINK_KEY = "imdb_link"
EPISODES_KEY = "No. of episodes"

BOX_OFFICE_KEY = "Box office"
BUDGET_KEY = "Budget"

# Share of null values at which a wide-table column is dropped.
SPARSE_NULL_SHARE = 0.9

# Keys later steps read; the sparse-column rule never drops them.
PROTECTED_KEYS = [
    "url", "title", "imdb_link", BOX_OFFICE_KEY, BUDGET_KEY, "Release date",
    "Running time", "Language", "Production company(s)", "Country", "Distributor",
    "Producer(s)", "Director", "Starring", "Cinematography", "Editor(s)",
    "Writer(s)", "Composer(s)", "Based on",
]

# Keys whose free text is replaced by a typed column in the clean table.
PARSED_KEYS = [BOX_OFFICE_KEY, BUDGET_KEY, "Release date", "Running time"]

# Column names for keys whose plain-name rule would read badly.
COLUMN_NAME_OVERRIDES = {"Production company(s)": "production_company"}


def parsed_records(records: DataFrame) -> DataFrame:
    """``pos, record, fields``: records that are JSON objects."""
    return parse_records(records)


def film_records(parsed: DataFrame) -> DataFrame:
    """Records describing a film (key presence only; null values count)."""
    return filter_key_presence(parsed, any_of=DIRECTOR_KEYS, all_of=[LINK_KEY],
                               none_of=[EPISODES_KEY])


def with_imdb_id(df: DataFrame) -> DataFrame:
    """Add ``imdb_id`` from the record's link when it is a JSON string."""
    return df.withColumn("imdb_id", extract_imdb_id(json_string(F.col(FIELDS)[LINK_KEY])))


def release_date_text(fields: F.Column) -> F.Column:
    """Release date text by synonym priority, flattened."""
    return flatten_cell(first_present(fields, SYNONYM_KEYS["Release date"]))


def running_time_text(fields: F.Column) -> F.Column:
    """Running time text by synonym priority, flattened."""
    return flatten_cell(first_present(fields, SYNONYM_KEYS["Running time"]))


def box_office_text(fields: F.Column) -> F.Column:
    """Box-office text, flattened and with ranges collapsed."""
    return collapse_money_range(flatten_cell(fields[BOX_OFFICE_KEY]))


def collapsed_budget_text(fields: F.Column) -> F.Column:
    """Budget text, flattened and with ranges collapsed, footnote marks left in."""
    return collapse_money_range(flatten_cell(fields[BUDGET_KEY]))


def budget_text(fields: F.Column) -> F.Column:
    """Budget text, flattened, ranges collapsed, footnote marks removed."""
    return clean_budget_text(flatten_cell(fields[BUDGET_KEY]))


TYPED_COLUMNS = ["title", "url", "imdb_link", "box_office", "budget", "release_date",
                 "running_time"]


def with_typed_columns(df: DataFrame, fields: str = FIELDS) -> DataFrame:
    """Add the typed film columns (:data:`TYPED_COLUMNS`) to parsed records.

    Each parser reads its input several times; computing the raw cell, then
    the cleaned text, then the value as separate projections means every step
    reads a column instead of a copy of the previous step's expression, so
    plans stay small and each regular expression runs once per row.
    """
    f = F.col(fields)
    cells = df.withColumns({
        "title": json_string(f["title"]),
        "url": json_string(f["url"]),
        "imdb_link": json_string(f[LINK_KEY]),
        "_box_cell": f[BOX_OFFICE_KEY],
        "_budget_cell": f[BUDGET_KEY],
        "_release_cell": first_present(f, SYNONYM_KEYS["Release date"]),
        "_running_cell": first_present(f, SYNONYM_KEYS["Running time"]),
    })
    flat = cells.withColumns({
        "_box_text": flatten_cell(F.col("_box_cell")),
        "_budget_text": flatten_cell(F.col("_budget_cell")),
        "_release_text": flatten_cell(F.col("_release_cell")),
        "_running_text": flatten_cell(F.col("_running_cell")),
    })
    cleaned = flat.withColumns({
        "_box_text": collapse_money_range(F.col("_box_text")),
        "_budget_text": clean_budget_text(F.col("_budget_text")),
    })
    parsed = cleaned.withColumns({
        "box_office": parse_money(F.col("_box_text")),
        "budget": parse_money(F.col("_budget_text")),
        "release_date": parse_release_date(F.col("_release_text")),
        "running_time": parse_running_time(F.col("_running_text")),
    })
    return parsed.drop("_box_cell", "_budget_cell", "_release_cell", "_running_cell",
                       "_box_text", "_budget_text", "_release_text", "_running_text")


def wiki_typed_films(records: DataFrame) -> DataFrame:
    """One typed row per deduplicated film: ``pos, imdb_id, title, url,
    imdb_link, box_office, budget, release_date, running_time``."""
    films = with_imdb_id(film_records(parsed_records(records)))
    typed = with_typed_columns(films).select("pos", "imdb_id", *TYPED_COLUMNS)
    return keep_first_by_key(typed, "imdb_id", "pos")


def plain_column_name(key: str) -> str:
    """A column name for a record key: lower case, '(s)' as 's', other
    runs of non-alphanumerics as '_'."""
    if key in COLUMN_NAME_OVERRIDES:
        return COLUMN_NAME_OVERRIDES[key]
    name = key.lower().replace("(s)", "s")
    name = re.sub(r"[^0-9a-z]+", "_", name).strip("_")
    return name or "key"


def column_names_for(keys: list[str], taken: set[str]) -> dict[str, str]:
    """Unique plain column names for ``keys``, avoiding ``taken``."""
    names: dict[str, str] = {}
    used = set(taken)
    for key in keys:
        base = plain_column_name(key)
        name, i = base, 2
        while name in used:
            name, i = f"{base}_{i}", i + 1
        used.add(name)
        names[key] = name
    return names


def dense_columns(records: DataFrame) -> DataFrame:
    """``column, nulls``: the columns of the widened, deduplicated films that are
    null in less than :data:`SPARSE_NULL_SHARE` of them, before texts are parsed.

    Alternative titles form one column, ``alt_titles``, and synonym keys one named
    after their target.  Both counts come from one aggregate over all columns, in
    which a film adds a row for each value that it has.
    """
    films = with_imdb_id(film_records(parsed_records(records)))
    films = keep_first_by_key(films.drop("record"), "imdb_id", "pos")
    films = merge_synonym_keys(fold_keys_to_map(films, ALT_TITLE_KEYS, "alt_titles"), SYNONYM_KEYS)
    added = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), c) for c in ("alt_titles", "imdb_id")]))
    filled = F.map_keys(F.map_filter(FIELDS, lambda k, v: ~is_json_null(v)
                                     & ~k.isin("alt_titles", "imdb_id")))
    # A null name stands for the film itself, so its count is that of all films.
    counts = materialize(films.select(F.explode(F.concat(added, filled, F.array(F.lit(None)))).alias("column"))
                         .groupBy("column").agg(F.count(F.lit(1)).alias("n")), "column-counts")
    total = counts.where("column is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    nulls = F.lit(total) - F.col("n")
    return (counts.where("column is not null").where(nulls < SPARSE_NULL_SHARE * total)
            .select("column", nulls.alias("nulls")))


def clean_wiki_films(records: DataFrame) -> DataFrame:
    """The wide, typed wiki film table.

    One row per deduplicated film record: ``pos``, ``imdb_id``,
    ``alt_titles`` (when kept), one VARIANT column per remaining record key
    that is non-null in more than a tenth of the films (plus the keys later
    steps need), and typed ``box_office``, ``budget``, ``release_date`` and
    ``running_time`` replacing their free-text keys.

    The kept key set depends on the data: one aggregation counts the non-null
    values per key (a schema-sized result).  The deduplicated films are
    stored first (see :func:`marquee.session.materialize`) so the counts and
    the output read the same rows once.
    """
    films = with_imdb_id(film_records(parsed_records(records)))
    films = fold_keys_to_map(films, ALT_TITLE_KEYS, "alt_titles")
    films = merge_synonym_keys(films, SYNONYM_KEYS)
    films = with_typed_columns(films).drop("title", "url", "imdb_link", "record")
    films = keep_first_by_key(films, "imdb_id", "pos")
    films = materialize(films)

    totals = films.agg(F.count(F.lit(1)).alias("rows"),
                       F.count("alt_titles").alias("alt_non_null")).first()
    rows, alt_non_null = totals["rows"], totals["alt_non_null"]
    limit = SPARSE_NULL_SHARE * rows
    # The rule runs on the executors: only keys that survive it (each covers
    # more than a tenth of the films, so there are few) reach the driver,
    # however many rare or junk keys the records hold.
    dense = key_coverage(films).where(
        (F.lit(rows) - F.col("non_null") < F.lit(limit))
        | F.col("key").isin(PROTECTED_KEYS))
    kept = sorted(r["key"] for r in dense.select("key").collect() if r["key"] not in PARSED_KEYS)
    kept += [k for k in PROTECTED_KEYS if k not in kept and k not in PARSED_KEYS]
    fixed = ["pos", "imdb_id", "alt_titles", "box_office", "budget", "release_date",
             "running_time"]
    names = column_names_for(kept, set(fixed))
    wide = widen_records(films, kept, names)
    out = ["pos", "imdb_id"]
    if rows - alt_non_null < limit:
        out.append("alt_titles")
    out += [names[k] for k in kept]
    out += ["box_office", "budget", "release_date", "running_time"]
    return wide.select(*out)
