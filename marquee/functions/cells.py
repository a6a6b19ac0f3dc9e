"""Expressions over ragged JSON cells.

Raw infobox records are parsed into ``MAP<STRING, VARIANT>``: key presence
stays visible (a key holding JSON null is present, with a variant null value),
and each value keeps its JSON kind, so a string can be told from a list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.patterns import java_regex, IMDB_ID

#: Spark type used to parse one raw record.
RECORD_TYPE = "map<string,variant>"


def last_entry_per_key(parsed: Column) -> Column:
    """The map with one entry per key, the last one in the text, as a JSON
    object with a repeated key means; maps without repeats pass unchanged."""
    entries = F.map_entries(parsed)
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    repeated = F.size(F.array_distinct(F.map_keys(parsed))) < F.size(parsed)
    return F.when(repeated, F.map_from_entries(last)).otherwise(parsed)


def parse_record(record: Column) -> Column:
    """Parse JSON text into a key -> variant map; null unless it is an object.
    A key written twice in one object keeps its last value.

    The parsed map is read several times by the repeated-key rule; on whole
    tables use :func:`marquee.operators.records.parse_records`, which parses
    once and applies the rule to the parsed column.
    """
    return last_entry_per_key(F.from_json(record, RECORD_TYPE))


def is_json_null(value: Column) -> Column:
    """True for a JSON null or an absent (SQL null) value."""
    return value.isNull() | F.is_variant_null(value)


def json_kind(value: Column) -> Column:
    """The JSON kind of a variant in lower case: string, number, array,
    object, boolean or null; SQL null when the value is absent."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(schema == "VOID", "null")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema.startswith("OBJECT"), "object")
            .otherwise("number"))


def json_text(value: Column) -> Column:
    """The value as JSON text; null for JSON null or an absent value."""
    return F.when(~is_json_null(value), F.to_json(value))


def json_string(value: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.variant_get(value, "$", "string"))


def _string_items(value: Column) -> Column:
    """The items of a JSON array holding strings only (an empty array
    included); null for anything else."""
    items = F.try_variant_get(value, "$", "array<variant>")
    only_strings = F.forall(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.when(items.isNotNull() & only_strings,
                  F.try_variant_get(value, "$", "array<string>"))


def flatten_cell(value: Column) -> Column:
    """Render a string-or-list cell as one string.

    A JSON string is returned as is, an array of strings is joined with one
    space (an empty array gives ''), and any other value becomes its JSON
    text, so the number 1500000 gives '1500000'.  JSON null gives null.
    """
    return (F.when(is_json_null(value), F.lit(None))
            .when(F.schema_of_variant(value) == "STRING",
                  F.variant_get(value, "$", "string"))
            .otherwise(F.coalesce(F.array_join(_string_items(value), " "),
                                  F.to_json(value))))


def to_string_array(value: Column) -> Column:
    """A string-or-list cell as ARRAY<STRING>.

    A list keeps its items in order; any other value becomes a one-element
    array.  Strings stay as they are, null items stay null, and other items
    become their JSON text.  JSON null in place of the cell gives null.
    """
    def text(item: Column) -> Column:
        return F.when(F.schema_of_variant(item) == "STRING",
                      F.variant_get(item, "$", "string")).otherwise(json_text(item))

    items = F.try_variant_get(value, "$", "array<variant>")
    return (F.when(is_json_null(value), F.lit(None))
            .when(items.isNotNull(), F.transform(items, text))
            .otherwise(F.array(text(value))))


def extract_imdb_id(link: Column) -> Column:
    """The leftmost film-database id ("tt" plus seven digits) in a link;
    a longer digit run is cut to seven digits.  Null when nothing matches."""
    return F.regexp_substr(link, F.lit(java_regex(IMDB_ID)))


def first_present(record: Column, keys: list[str]) -> Column:
    """The value of the first key of ``keys`` present in the record map.

    Presence decides, not the value: a higher-priority key holding JSON null
    wins over a lower one holding text.  No key present gives SQL null.
    """
    result = F.lit(None)
    for key in reversed(keys):
        result = F.when(F.map_contains_key(record, key), record[key]).otherwise(result)
    return result
