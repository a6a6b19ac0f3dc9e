"""Matching two sources and resolving their disagreements.

The join is a plain equi-join that Spark plans as a sort-merge or broadcast
hash join from runtime sizes (adaptive execution); a key that holds a large
share of one side is split by adaptive skew-join handling.  Every other
operator here is a narrow projection or a partially aggregated count.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_suffixed(left: DataFrame, right: DataFrame, on: str,
                  suffixes: tuple[str, str] = ("_wiki", "_kaggle"),
                  null_safe: bool = False) -> DataFrame:
    """Inner equi-join on ``on``; only the columns both sides share (other
    than the key) get a suffix.  Null keys never match unless ``null_safe``.
    Repeated keys on either side fan out into one row per pair."""
    shared = (set(left.columns) & set(right.columns)) - {on}
    lsuf, rsuf = suffixes
    left = left.withColumnsRenamed({c: c + lsuf for c in shared})
    right = right.withColumnsRenamed({c: c + rsuf for c in shared})
    if null_safe:
        r = right.withColumnRenamed(on, "__right_key")
        return (left.join(r, left[on].eqNullSafe(r["__right_key"]), "inner")
                .drop("__right_key"))
    return left.join(right, on=on, how="inner")


def columns_differ(a: Column, b: Column) -> Column:
    """True when two values are not the same; a null on either side (or
    both) counts as different."""
    return F.coalesce(a != b, F.lit(True))


def is_missing(value: Column, empty_counts: bool = True) -> Column:
    """True for null, and for '' when ``empty_counts``."""
    return (value.isNull() | (value == "")) if empty_counts else value.isNull()


def date_conflict(newer: Column, older: Column,
                  newer_after: str = "1996-01-01", older_before: str = "1965-01-01") -> Column:
    """A bad match: ``newer`` is after ``newer_after`` while ``older`` is
    before ``older_before``.  Null on either side is never a conflict."""
    return F.coalesce((newer > F.to_date(F.lit(newer_after)))
                      & (older < F.to_date(F.lit(older_before))), F.lit(False))


def drop_flagged(df: DataFrame, flag: Column) -> DataFrame:
    """Remove the rows where ``flag`` is true; null counts as false."""
    return df.where(~F.coalesce(flag, F.lit(False)))


def fill_zero_from_fallback(primary: Column, fallback: Column) -> Column:
    """The primary value unless it is exactly 0, then the fallback (which may
    be null).  A null primary stays null.  Returned as DOUBLE."""
    p = primary.cast("double")
    return F.when(p == 0, fallback.cast("double")).otherwise(p)


def density_table(df: DataFrame, x: Column, y: Column, width: float,
                  x_name: str, y_name: str, count_name: str = "pairs") -> DataFrame:
    """A 2-D histogram: one row per occupied cell (floor(x / width),
    floor(y / width)) with the number of rows in it."""
    return (df.select(F.floor(x / F.lit(width)).cast("bigint").alias(x_name),
                      F.floor(y / F.lit(width)).cast("bigint").alias(y_name))
            .groupBy(x_name, y_name).agg(F.count(F.lit(1)).alias(count_name)))


def crosstab_years(df: DataFrame, a: Column, b: Column, a_name: str, b_name: str,
                   count_name: str = "pairs") -> DataFrame:
    """Counts per (year(a), year(b)) over rows where both dates are known."""
    return (df.where(a.isNotNull() & b.isNotNull())
            .select(F.year(a).alias(a_name), F.year(b).alias(b_name))
            .groupBy(a_name, b_name).agg(F.count(F.lit(1)).alias(count_name)))
