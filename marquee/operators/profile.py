"""Data-quality profiles as lazy report DataFrames.

Each profile is one distributed aggregation whose result is schema-sized (one
row per column, per distinct value or per bin); nothing but that result is
ever gathered.  Multi-column profiles compute every column in a single
``agg`` and then ``unpivot`` the one-row result, so the input is scanned once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize


def schema_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column``, ``type`` (SQL type name, lower case),
    ``non_null`` (rows holding a value; '' is a value) and ``rows``."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)])
    long = stats.unpivot(["__rows"], [f"c{i}" for i in range(len(columns))],
                         "slot", "non_null")
    names = F.create_map(*[x for i, c in enumerate(columns)
                           for x in (F.lit(f"c{i}"), F.lit(c))])
    kinds = F.create_map(*[x for i, c in enumerate(columns)
                           for x in (F.lit(f"c{i}"), F.lit(types[c]))])
    return long.select(names[F.col("slot")].alias("column"),
                       kinds[F.col("slot")].alias("type"),
                       F.col("non_null").cast("bigint").alias("non_null"),
                       F.col("__rows").cast("bigint").alias("rows"))


def value_counts(df: DataFrame, column: str | Column, name: str | None = None,
                 count_name: str = "count", dropna: bool = False,
                 ordered: bool = False) -> DataFrame:
    """Frequency table of one column; null is a value of its own unless
    ``dropna``.  With ``ordered`` the most frequent values come first (a
    global sort, which costs a sampling pass; leave it off for tables that are
    stored or joined rather than shown)."""
    col = F.col(column) if isinstance(column, str) else column
    name = name or (column if isinstance(column, str) else "value")
    src = df.select(col.alias(name))
    if dropna:
        src = src.where(F.col(name).isNotNull())
    counts = src.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))
    if ordered:
        counts = counts.orderBy(F.desc(count_name), F.asc_nulls_first(name))
    return counts


def constant_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns holding exactly one distinct value, null counting as a value.

    A column null in every row is constant; one value plus some nulls is not.
    Decided by count, non-null count, min and max in one pass (no distinct).
    No rows give no constant column.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"k{i}"), F.min(col).alias(f"lo{i}"),
                 F.max(col).alias(f"hi{i}")]
    stats = df.agg(*aggs)
    flags = []
    for i, c in enumerate(columns):
        k, lo, hi, n = F.col(f"k{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"), F.col("__n")
        constant = (n > 0) & ((k == 0) | ((k == n) & (lo == hi)))
        flags.append(F.when(constant, F.lit(c)))
    return (stats.select(F.explode(F.array(*flags)).alias("column"))
            .where(F.col("column").isNotNull()))


#: Distinct values per range partition when locating quantiles at scale.
QUANTILE_VALUES_PER_PARTITION = 1_000_000


def _interpolate(position: float, value_at) -> float:
    lo, hi = math.floor(position), math.ceil(position)
    a, b = value_at(lo), value_at(hi)
    return a + (b - a) * (position - lo)


def counts_per_value(df: DataFrame, column: str, label: str = "value-counts") -> DataFrame:
    """``v, n``: each distinct non-null (non-NaN) value of a column as DOUBLE
    with its number of rows; partially aggregated, stored once."""
    values = df.select(F.col(f"`{column}`").cast("double").alias("v"))
    values = values.where(F.col("v").isNotNull() & ~F.isnan("v"))
    return materialize(values.groupBy("v").agg(F.count(F.lit(1)).alias("n")), label)


def quantiles_from_counts(counts: DataFrame, quantiles: Sequence[float]) -> list:
    """Exact quantiles from a ``v, n`` table (see :func:`exact_quantiles`)."""
    size = counts.agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("total")).first()
    total = size["total"] or 0
    if total == 0:
        return [None for _ in quantiles]
    positions = [q * (total - 1) for q in quantiles]
    wanted = sorted({k for p in positions for k in (math.floor(p), math.ceil(p))})

    parts = math.ceil(size["distinct"] / QUANTILE_VALUES_PER_PARTITION)
    ranged = materialize(counts.repartitionByRange(parts, "v")
                         .withColumn("part", F.spark_partition_id()), "quantiles")
    totals = sorted((r["part"], r["n"]) for r in
                    ranged.groupBy("part").agg(F.sum("n").alias("n")).collect())
    offsets, running = {}, 0
    for part, n in totals:
        offsets[part], running = running, running + n
    offset = F.create_map(*[x for part, o in offsets.items()
                            for x in (F.lit(part), F.lit(o))])
    within = Window.partitionBy("part").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans = ranged.withColumn("end", F.sum("n").over(within) + offset[F.col("part")])
    spans = spans.withColumn("start", F.col("end") - F.col("n"))
    hit = F.lit(False)
    for k in wanted:
        hit = hit | ((F.col("start") <= k) & (F.lit(k) < F.col("end")))
    found = {}
    for r in spans.where(hit).collect():
        for k in wanted:
            if r["start"] <= k < r["end"]:
                found[k] = r["v"]
    return [_interpolate(p, found.__getitem__) for p in positions]


def exact_quantiles(df: DataFrame, column: str, quantiles: Sequence[float]) -> list:
    """Exact quantiles of a numeric column, linearly interpolated between the
    sorted values at positions floor(q(n-1)) and ceil(q(n-1)); every entry
    is None when the column has no value.

    Values are first counted per distinct value (partially aggregated).  That
    table is range-partitioned by value, each partition's total is read (one
    number per partition), running sums are taken inside each partition, and
    only the rows holding the wanted positions are read, so no task or driver
    ever holds all distinct values.
    """
    return quantiles_from_counts(counts_per_value(df, column, "quantiles"), quantiles)


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max of one column.

    The input is read once, into per-value counts (:func:`counts_per_value`).
    The moments come from that table in two passes (mean, then the sum of
    squared deviations, which stays accurate for large means), and the
    quartiles are exact and linearly interpolated.
    """
    counts = counts_per_value(df, column, "describe")
    q25, q50, q75 = quantiles_from_counts(counts, (0.25, 0.5, 0.75))
    first = counts.agg(F.sum("n").alias("count"), (F.sum(F.col("v") * F.col("n"))
                                                   / F.sum("n")).alias("mean"),
                       F.min("v").alias("min"), F.max("v").alias("max")).first()
    n, mean = first["count"] or 0, first["mean"]
    spread = counts.agg(F.sum(F.col("n") * (F.col("v") - F.lit(mean)) ** 2).alias("ss")).first()
    std = math.sqrt(spread["ss"] / (n - 1)) if n >= 2 else None
    return df.sparkSession.createDataFrame(
        [(n, mean, std, first["min"], q25, q50, q75, first["max"])],
        "count bigint, mean double, std double, min double, q25 double, q50 double, "
        "q75 double, max double")


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram over [min, max]: ``bin, lower, upper, rows``.

    Bin k spans lo + k*w <= v < lo + (k+1)*w with w = (max - min) / bins; the
    last bin also holds max.  Empty bins are listed with 0.  When min = max
    every value is in bin 0.  No rows when the column has no value.

    The input is read once: values are counted per distinct value (partially
    aggregated, stored), and the bounds and the bins come from that table.
    The bin table has ``bins`` rows.
    """
    spark = df.sparkSession
    counts = counts_per_value(df, column, "histogram")
    bounds = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    schema = "bin int, lower double, upper double, rows bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    edges = [(k, lo + k * width, lo + (k + 1) * width) for k in range(bins)]
    if width == 0:
        binned = counts.select(F.lit(0).alias("bin"), "n")
    else:
        guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)),
                                   F.lit(0)), F.lit(bins - 1)).cast("int")
        lower = F.lit(lo) + guess * F.lit(width)
        upper = F.lit(lo) + (guess + 1) * F.lit(width)
        # The floor of the scaled value can be one off from the edge
        # comparisons; settle it against the edges as defined.
        exact = (F.when((F.col("v") < lower) & (guess > 0), guess - 1)
                 .when((F.col("v") >= upper) & (guess < bins - 1), guess + 1)
                 .otherwise(guess))
        binned = counts.select(exact.alias("bin"), "n")
    per_bin = binned.groupBy("bin").agg(F.sum("n").alias("rows"))
    edge_rows = spark.createDataFrame(edges, "bin int, lower double, upper double")
    return (edge_rows.join(per_bin, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def approx_quantiles(df: DataFrame, column: str,
                     quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                     relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles (``q``, value) from a mergeable sketch; each
    returned value is an input value within ``relative_error`` of the rank.
    No rows when the column has no value."""
    accuracy = int(round(1.0 / relative_error))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    sketch = df.agg(F.percentile_approx(F.col(column), qs, accuracy).alias("v"))
    return (sketch.select(F.posexplode("v").alias("i", column))
            .select(qs[F.col("i")].alias("q"), F.col(column))
            .where(F.col(column).isNotNull()))


def pattern_coverage(df: DataFrame, flags: dict[str, Column],
                     total_name: str = "values", rest_name: str = "neither",
                     rest: Column | None = None) -> DataFrame:
    """One row counting the rows, the rows meeting each flag, and the rows
    meeting ``rest`` (default: none of the flags)."""
    if rest is None:
        rest = F.lit(True)
        for flag in flags.values():
            rest = rest & ~flag
    return df.agg(F.count(F.lit(1)).alias(total_name),
                  *[F.count_if(flag).alias(name) for name, flag in flags.items()],
                  F.count_if(rest).alias(rest_name))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column`` and ``nulls`` (rows holding null),
    from a single aggregation."""
    columns = list(columns or df.columns)
    stats = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}")
                     for i, c in enumerate(columns)])
    long = stats.unpivot([], [f"c{i}" for i in range(len(columns))], "slot", "nulls")
    names = F.create_map(*[x for i, c in enumerate(columns)
                           for x in (F.lit(f"c{i}"), F.lit(c))])
    return long.select(names[F.col("slot")].alias("column"),
                       F.col("nulls").cast("bigint").alias("nulls"))


def prune_sparse_columns(df: DataFrame, max_null_share: float = 0.9,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns whose null count is ``max_null_share`` of the rows or
    more; columns in ``keep`` always stay.

    The null counts are one schema-sized aggregate; the result keeps the
    input's column order.
    """
    counts = {r["column"]: r["nulls"] for r in null_counts(df).collect()}
    rows = df.count()
    kept = [c for c in df.columns if c in keep or counts[c] < max_null_share * rows]
    return df.select(*[F.col(f"`{c}`") for c in kept])


def filter_out_of_domain(df: DataFrame, column: str, allowed: Sequence[object]) -> DataFrame:
    """Rows whose ``column`` is not one of ``allowed``; null counts as outside."""
    inside = F.col(f"`{column}`").isin(list(allowed))
    return df.where(~F.coalesce(inside, F.lit(False)))
