"""Spot checks: first, last and middle rows in file order, and random samples.

All of them are top-k plans (``TakeOrderedAndProject``): each partition keeps
its own best k rows and only those are merged, so no task ever holds more than
k rows however large the table is.  A slice far from the start is first narrowed
down to the ranges that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges that rows are counted in to find a slice, and rows beside it that a task
#: may have to sort.
RANGES, SORTED_ROWS = 4096, 100_000


def head_rows(df: DataFrame, n: int = 5, order: str = "pos") -> DataFrame:
    """The ``n`` rows with the smallest ``order``."""
    return df.orderBy(F.col(order).asc()).limit(n)


def tail_rows(df: DataFrame, n: int = 5, order: str = "pos") -> DataFrame:
    """The ``n`` rows with the largest ``order``, in ascending order."""
    return df.orderBy(F.col(order).desc()).limit(n).orderBy(F.col(order).asc())


def range_of_rank(df: DataFrame, rank: int, order: str) -> tuple[int, int, int] | None:
    """The least and greatest ``order`` of a small range that holds the row of that
    rank, and how many rows come before the range; None if there are fewer rows.

    Counts rows in :data:`RANGES` ranges of ``order`` and looks again into the one
    that holds the rank, while it is large.
    """
    low, high = df.agg(F.min(order), F.max(order)).first()
    before = 0
    while low is not None:
        width = (high - low) // RANGES + 1
        counts = dict(df.where(F.col(order).between(low, high))
                      .groupBy(F.expr(f"(`{order}` - {low}) div {width}").alias("at"))
                      .agg(F.count(F.lit(1))).collect())
        for at in sorted(counts):
            if rank < before + counts[at]:
                break
            before += counts[at]
        else:
            return None
        low, high = low + at * width, low + (at + 1) * width - 1
        if width == 1 or counts[at] <= SORTED_ROWS:
            return low, high, before
    return None


def slice_rows(df: DataFrame, start: int, stop: int, order: str = "pos") -> DataFrame:
    """Rows ranked ``start <= rank < stop`` by ascending ``order`` (rank from
    0), like a Python slice of the rows in file order.

    ``order`` is a whole number and never null.  Far from the start, only the ranges
    of ``order`` that hold the slice are read and sorted.
    """
    if stop <= start:
        return df.limit(0)
    if stop > SORTED_ROWS:
        first, last = (range_of_rank(df, rank, order) for rank in (start, stop - 1))
        if first is None:
            return df.limit(0)
        low, _, before = first
        df, start, stop = df.where(F.col(order) >= low), start - before, stop - before
        if last is not None:
            df = df.where(F.col(order) <= last[1])
    return df.orderBy(F.col(order).asc()).offset(start).limit(stop - start)


def sample_rows(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement (all rows when fewer).

    Each row gets a pseudo-random key from its content, hashed with ``seed``;
    the ``n`` smallest keys win.  The same seed on the same rows gives the same
    sample, however the input is split.  Repeated rows share a key.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in df.columns])
    return (df.withColumn("__sample_key", key)
            .orderBy("__sample_key").limit(n).drop("__sample_key"))
