"""Typed conversions of text columns.

Strict conversions fail the whole job on bad input, independent of the
session's ANSI setting: a value that does not convert raises an error naming
the column and the offending text.  Lenient conversions return null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Decimal text: digits with an optional sign, point and exponent.
DECIMAL = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def _fail(column_name: str, what: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{column_name}: {what}: "),
                                  F.coalesce(value.cast("string"), F.lit("NULL"))))


def strict_cast(value: Column, spark_type: str, column_name: str,
                required: bool = False) -> Column:
    """Convert text to ``spark_type``; fail on text that does not convert.

    Null stays null unless ``required``, in which case a null fails too.
    Numbers must be decimal text, so ``NaN``, ``Infinity``, ``5f`` and
    ``0x1p3`` fail.
    """
    converted = value.try_cast(spark_type)
    bad = value.isNotNull() & converted.isNull()
    if spark_type in ("double", "float"):
        bad = bad | ~value.rlike(DECIMAL)
    result = F.when(bad, _fail(column_name, f"not a valid {spark_type}", value))
    if required:
        result = result.when(value.isNull(), _fail(column_name, "missing value", value))
    return result.otherwise(converted)


def strict_integral_number(value: Column, column_name: str) -> Column:
    """BIGINT from integer-valued decimal text such as '12.0'; fails on text
    that is not a number or has a fraction.  Large counts stay exact."""
    number = F.when(value.rlike(DECIMAL), value.try_cast("decimal(38,18)"))
    whole = number.try_cast("bigint")
    bad = value.isNotNull() & (whole.isNull() | (number != whole))
    return (F.when(bad, _fail(column_name, "not an integer-valued number", value))
            .otherwise(whole))


def strict_date(value: Column, column_name: str, fmt: str = "yyyy-MM-dd") -> Column:
    """DATE from text in ``fmt``; fails on text that is not such a date."""
    parsed = F.try_to_date(value, fmt)
    # Year 0 does not exist in the calendar; treat it as an impossible date.
    converted = F.when(F.year(parsed) >= 1, parsed)
    return (F.when(value.isNotNull() & converted.isNull(),
                   _fail(column_name, f"not a {fmt} date", value))
            .otherwise(converted))


def flag_to_boolean(value: Column, true_text: str = "True") -> Column:
    """True only for exactly ``true_text``; other text and null give false."""
    return value.eqNullSafe(F.lit(true_text))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a TIMESTAMP (shown in the session zone, UTC)."""
    return F.timestamp_seconds(seconds)


def lenient_double(value: Column) -> Column:
    """DOUBLE from text; null when it does not convert or is NaN."""
    converted = value.try_cast("double")
    return F.when(~F.isnan(converted), converted)
