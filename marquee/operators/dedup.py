"""Keyed deduplication that keeps the first row in file order.

Per key, ``min_by(row, order)`` picks the row with the smallest order value.
It is an ordinary aggregate, so Spark reduces every partition to one row per
key before the shuffle: a key holding a large share of the rows (for example
every record without an id, which form one group) costs one row per
partition in the exchange instead of landing whole in one task.  The input is
read once; no window sorts a hot key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first_by_key(df: DataFrame, key: str, order: str = "pos") -> DataFrame:
    """Keep, per distinct ``key`` value, the row with the smallest ``order``.

    Null keys form one group, which keeps exactly one row.  ``order`` must be
    unique (it is the file position).  Columns keep their order.
    """
    payload = [c for c in df.columns if c != key]
    firsts = df.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(f"`{c}`") for c in payload]), F.col(order)).alias("_first"))
    return firsts.select(*[F.col(key) if c == key else F.col("_first").getField(c).alias(c)
                           for c in df.columns])


def fetch_firsts(df: DataFrame, keys: DataFrame, key: str, order: str = "pos") -> DataFrame:
    """The rows of ``df`` that are first of their ``key``, with the key.

    ``keys`` holds ``key`` and ``order``, which must be unique, of the rows to choose
    from.  For wide rows: the choice is made on these two columns, and the chosen rows
    are then looked up by a hash of their order, so that no wide row is ever sorted or
    aggregated.  Null keys form one group.
    """
    firsts = keys.groupBy(key).agg(F.min(order).alias(order))
    return df.join(firsts.hint("shuffle_hash"), order)


def dedup_row_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: ``rows_before``, ``rows_after`` (distinct key values, null
    counting as one value) and ``removed``."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_before"),
                        F.count(F.lit(1)).alias("rows_after"))
            .withColumn("removed", F.col("rows_before") - F.col("rows_after")))
