"""Typing the film metadata export.

Every export column arrives as text.  Rows whose ``adult`` flag is anything
but exactly 'False' are dropped first -- that also removes the broken rows
whose fields shifted -- and only then are the remaining columns converted.
Conversions are strict: a kept row with a missing budget or id, a number that
does not parse or an impossible date fails the job instead of silently
becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.casts import (flag_to_boolean, lenient_double, strict_cast,
                                     strict_date, strict_integral_number)
from marquee.operators.profile import filter_out_of_domain
from marquee.session import materialize
from marquee.sources.catalog import METADATA_COLUMNS

KEEP_ADULT = "False"

#: Column types of the cleaned metadata, in output order.
CLEAN_METADATA_TYPES = {
    "belongs_to_collection": "string", "budget": "bigint", "genres": "string",
    "homepage": "string", "id": "bigint", "imdb_id": "string",
    "original_language": "string", "original_title": "string", "overview": "string",
    "popularity": "double", "poster_path": "string", "production_companies": "string",
    "production_countries": "string", "release_date": "date", "revenue": "double",
    "runtime": "double", "spoken_languages": "string", "status": "string",
    "tagline": "string", "title": "string", "video": "boolean",
    "vote_average": "double", "vote_count": "bigint",
}


def non_adult(metadata: DataFrame) -> DataFrame:
    """Rows whose adult flag is exactly 'False', without the flag."""
    return metadata.where(F.col("adult") == KEEP_ADULT).drop("adult")


def bad_adult_rows(metadata: DataFrame) -> DataFrame:
    """Rows whose adult flag is neither 'True' nor 'False' (null included);
    these are the broken, shifted export rows."""
    return filter_out_of_domain(metadata, "adult", ["True", "False"])


def lenient_metadata_columns() -> dict[str, F.Column]:
    """Conversions that turn bad text into null instead of failing."""
    c = F.col
    return {
        "budget": c("budget").try_cast("bigint"), "id": c("id").try_cast("bigint"),
        "popularity": lenient_double(c("popularity")), "revenue": lenient_double(c("revenue")),
        "runtime": lenient_double(c("runtime")),
        "vote_average": lenient_double(c("vote_average")),
        "vote_count": F.when(F.floor(lenient_double(c("vote_count")))
                             == lenient_double(c("vote_count")),
                             lenient_double(c("vote_count")).cast("bigint")),
        "release_date": F.try_to_date(c("release_date"), "yyyy-MM-dd"),
        "video": flag_to_boolean(c("video")),
    }


def typed_metadata_columns() -> dict[str, F.Column]:
    """Strict conversions of the metadata text columns."""
    c = F.col
    return {
        "budget": strict_cast(c("budget"), "bigint", "budget", required=True),
        "id": strict_cast(c("id"), "bigint", "id", required=True),
        "popularity": strict_cast(c("popularity"), "double", "popularity"),
        "revenue": strict_cast(c("revenue"), "double", "revenue"),
        "runtime": strict_cast(c("runtime"), "double", "runtime"),
        "vote_average": strict_cast(c("vote_average"), "double", "vote_average"),
        "vote_count": strict_integral_number(c("vote_count"), "vote_count"),
        "release_date": strict_date(c("release_date"), "release_date"),
        "video": flag_to_boolean(c("video")),
    }


def clean_film_metadata(metadata: DataFrame, strict: bool = True) -> DataFrame:
    """Typed, non-adult metadata rows (repeated rows kept), columns as in
    :data:`CLEAN_METADATA_TYPES`.  With ``strict=False`` text that does not
    convert becomes null instead of failing the job."""
    typed = typed_metadata_columns() if strict else lenient_metadata_columns()
    kept = non_adult(metadata)
    return kept.select(*[typed[n].alias(n) if n in typed else F.col(n)
                         for n in METADATA_COLUMNS if n != "adult"])


def validated(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it back.

    Strict conversions only fail when evaluated, and an optimizer may filter
    rows (for example null join keys) before a projection runs.  Storing
    the cleaned table evaluates every conversion on every kept row once, and
    later joins and reports read the stored result.
    """
    return materialize(df)
