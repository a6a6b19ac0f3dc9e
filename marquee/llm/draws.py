"""Random draws as column expressions.

A draw is a function of hashed keys, so a repeated or retried task draws the
same numbers.  Counts are drawn by inverting their distribution: its weights
follow from a ratio between neighbours, start at 1 and are summed once to find
the total and once to find the value at which the running sum passes it.  The
range covers nine standard deviations on either side of the mean, beyond which
lies less than a double can tell from nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(*keys: Column) -> Column:
    """A number in (0, 1) that the keys decide."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12).cast("double") + 0.5) / float(2 ** 52)


def inverted(u: Column, first: Column, last: Column,
             ratio: Callable[[Column], Column]) -> Column:
    """The value in ``first..last`` at which the distribution passes ``u``;
    ``ratio(k)`` is the weight of k + 1 over that of k."""
    steps = F.sequence(first.cast("long"), last.cast("long"))
    one = F.lit(1.0)
    total = F.aggregate(
        steps, F.struct(one.alias("w"), one.alias("sum")),
        lambda a, k: F.struct((a.w * ratio(k)).alias("w"),
                              (a["sum"] + a.w * ratio(k)).alias("sum")),
        lambda a: a["sum"])
    return F.aggregate(
        steps,
        F.struct(one.alias("w"), one.alias("sum"), first.cast("long").alias("value"),
                 (u * total).alias("goal")),
        lambda a, k: F.struct((a.w * ratio(k)).alias("w"),
                              (a["sum"] + a.w * ratio(k)).alias("sum"),
                              F.when(a["sum"] <= a.goal, k + 1).otherwise(a.value).alias("value"),
                              a.goal.alias("goal")),
        lambda a: a.value)


def poisson(u: Column, mean: Column) -> Column:
    """A Poisson count with that mean."""
    reach = 9 * F.sqrt(mean)
    return inverted(u, F.floor(F.greatest(F.lit(0.0), mean - reach - 10)),
                    F.ceil(mean + reach + 20), lambda k: mean / (k + 1))


def hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``marked`` rows are among ``drawn`` ones out of ``total``."""
    n, k_all, m = (x.cast("double") for x in (total, marked, drawn))
    size = F.greatest(n, F.lit(1.0))
    mean = m * k_all / size
    reach = 10 + 9 * F.sqrt(mean * (1 - k_all / size) * (n - m) / F.greatest(n - 1, F.lit(1.0)))
    least = F.greatest(F.lit(0.0), m + k_all - n)
    most = F.least(m, k_all)
    return inverted(
        u, F.greatest(least, F.floor(mean - reach)), F.least(most, F.ceil(mean + reach)),
        lambda k: (k_all - k) * (m - k) / ((k + 1) * F.greatest(n - k_all - m + k + 1, F.lit(1.0))))
