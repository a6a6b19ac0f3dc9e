"""Find the nearest vectors by sorting them along space-filling curves.

Vectors that are near each other mostly lie near each other on a Hilbert curve
through a few projected dimensions, but some pairs are torn apart by it.  So
several curves are used, each through its own projection and with its own shift.
Spark sorts the vectors along each one by range partitioning; a query meets the
vectors in a window around its place on every curve, in blocks of fixed size.
What the windows find is merged, and exact distances on the original vectors
decide.

How wide a window must be depends on the data.  The true neighbours of a bounded
sample of queries tell: they are found by brute force over all vectors, and the
window is as wide as it takes to meet the wanted share of them.  Vectors without
any structure need windows of a fixed share of all rows; the nearer neighbours
are, compared with other vectors, the narrower the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.rows import quoted, reach_workers, sent
from marquee.session import materialize

#: Curves, the dimensions that each one fills, and the bits of a coordinate.
CURVES, DIMENSIONS, BITS = 4, 8, 7
#: Vectors that the curves are fitted on, and queries that the window is fitted on.
FITTED_VECTORS, FITTED_QUERIES = 10_000, 128
#: Share of the fitted queries' true neighbours that the windows must meet.
WANTED = 0.96
#: Vectors in a block of a curve, and queries that meet a block in one task at most
#: on average.
BLOCK, BLOCK_QUERIES = 8192, 4096
#: Neighbours found in a block that are measured exactly, for each one wanted.
MEASURED = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of cells, given as rows of coordinates with so
    many bits; ``bits`` times the dimensions must stay below 64.

    The coordinates are turned into the curve's own by undoing, from the largest
    cubes to the smallest, the reflections and swaps of axes inside each cube.
    """
    x = cells.T.astype(np.int64)
    side = 1 << (bits - 1)
    while side > 1:
        for axis in x:
            upper = (axis & side) != 0
            swap = np.where(upper, 0, (x[0] ^ axis) & (side - 1))
            x[0] ^= np.where(upper, side - 1, swap)
            axis ^= swap
        side >>= 1
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


@dataclass(frozen=True)
class Curves:
    """Projections, one for each curve, and where their grids start and end; and
    the largest size of an entry, for short codes."""

    axes: np.ndarray
    low: np.ndarray
    width: np.ndarray
    largest: float

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The place of every vector on each curve, one row for each vector."""
        side = 1 << BITS
        return np.stack([hilbert_keys(np.clip((vectors @ axes - low) / width * side, 0, side - 1), BITS)
                         for axes, low, width in zip(self.axes, self.low, self.width)], axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Entries as single bytes, for the first comparison."""
        return np.clip(np.rint(vectors / self.largest * 127), -127, 127).astype(np.int8)


def fit_curves(sample: np.ndarray, seed: int = 1) -> Curves:
    """Curves through random projections, each shifted by a random part of its
    width.  Vectors outside the sample's range lie on the edge of the grid."""
    rng = np.random.default_rng(seed)
    size = sample.shape[1]
    axes = np.stack([np.linalg.qr(rng.normal(size=(size, min(size, DIMENSIONS))))[0] for _ in range(CURVES)])
    seen = sample @ axes
    low, high = seen.min(axis=(1, 2)), seen.max(axis=(1, 2))
    width = np.maximum(high - low, 1e-9)[:, None] * 1.25
    return Curves(axes, low[:, None] - width * rng.uniform(0, 0.2, (CURVES, axes.shape[2])), width,
                  max(float(np.abs(sample).max()), 1e-30))


def rows_of(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def nearest_of(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and squared distance of each query's ``k`` nearest vectors."""
    away = (queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1) - 2 * queries @ vectors.T
    k = min(k, away.shape[1])
    near = np.argpartition(away, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(queries)), k), near.ravel(), np.take_along_axis(away, near, 1).ravel()


def sound_vectors(vectors: DataFrame, id_name: str, vector: str, is_query: Column) -> DataFrame:
    """``id, vector, asks`` and a ``digest`` that copies of a vector share, without
    vectors that are null or zero or hold null or endless entries."""
    entries = F.transform(quoted(vector), lambda x: x.cast("double") + 0.0)
    rows = vectors.select(quoted(id_name).alias("id"), entries.alias("vector"), is_query.alias("asks"))
    sound = (F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
             & F.exists("vector", lambda x: x != 0))
    rows = rows.where(F.coalesce(sound, F.lit(False)) & F.col("id").isNotNull())
    digest = F.struct(F.xxhash64("vector"), F.hash("vector"))
    return rows.withColumn("digest", digest)


def along_curves(points: DataFrame, curves: Curves) -> DataFrame:
    """``curve, place, point``: every point's rank on every curve, from 0."""
    known = sent(curves)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = known.value.keys(rows_of(batch.column(1)))
                yield pa.record_batch({"point": batch.column(0), "keys": pa.array(found.tolist())})

    placed = (points.select("point", "vector").mapInArrow(keys, "point long, keys array<long>")
              .select("point", F.posexplode("keys").alias("curve", "key"))
              .repartitionByRange("curve", "key", "point").sortWithinPartitions("curve", "key", "point")
              .select("curve", "point", F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().alias("row")))
    # The ids rise within a task, which keeps the order of the sorted rows.
    placed = materialize(placed, "curves")
    before = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("curve", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
             .select("curve", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (placed.join(parts, ["curve", "part"])
            .select("curve", "point", (F.col("row") - F.col("first") + F.col("before")).alias("place")))


def true_neighbours(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query, point``: the ``k`` nearest points of a few ``queries`` by brute
    force, which every task does for its own points."""
    table = queries.toArrow()
    asked = sent((table["point"].to_numpy(), rows_of(table["vector"].combine_chunks())))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted = asked.value
        for batch in batches:
            if batch.num_rows:
                query, near, away = nearest_of(wanted, rows_of(batch.column(1)), k + 1)
                yield pa.record_batch({"query": ids[query], "point": batch.column(0).take(pa.array(near)),
                                       "away": away})

    order = Window.partitionBy("query").orderBy("away")
    return (points.select("point", "vector").mapInArrow(search, "query long, point long, away double")
            .where("query != point").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query", "point"))


def fitted_window(points: DataFrame, places: DataFrame, queries: DataFrame, k: int) -> int:
    """How many places away on its nearest curve a neighbour may be, for the windows
    to meet the wanted share of true ones."""
    sample = queries.orderBy(F.xxhash64("point"), "point").limit(FITTED_QUERIES)
    pairs = true_neighbours(points, sample, k)
    own = places.select(F.col("point").alias("query"), "curve", F.col("place").alias("own"))
    gaps = (pairs.join(places, "point").join(own, ["query", "curve"])
            .groupBy("query", "point").agg(F.min(F.abs(F.col("place") - F.col("own"))).alias("gap")))
    return int(gaps.agg(F.percentile("gap", WANTED)).first()[0] or 0) + k


def met_in_windows(points: DataFrame, places: DataFrame, queries: DataFrame, curves: Curves,
                   window: int, k: int) -> DataFrame:
    """``query, point``: the ``k`` points nearest to each query by their codes, out
    of all that its windows meet."""
    known = sent(curves)

    def coded(column: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in known.value.codes(rows_of(column))], pa.binary())

    codes = points.select("point", "asks", F.arrow_udf(coded, "binary")("vector").alias("code"))
    placed = places.join(codes, "point")
    n, asking = points.count(), queries.count()
    # Wide windows bring many queries to a block; then several tasks share them.
    groups = 1 + int(asking * min(1.0, (2 * window + BLOCK) / max(n, 1)) / BLOCK_QUERIES)
    at = (F.col("place") / BLOCK).cast("long")
    parts = F.sequence(F.lit(0), F.lit(groups - 1))
    there = placed.select("curve", at.alias("block"), F.explode(parts).alias("part"),
                          F.lit(False).alias("asked"), "point", "code")
    last = (F.least(F.col("place") + window, F.lit(max(n - 1, 0))) / BLOCK).cast("long")
    first = (F.greatest(F.col("place") - window, F.lit(0)) / BLOCK).cast("long")
    asked = (placed.where("asks")
             .select("curve", F.explode(F.sequence(first, last)).alias("block"),
                     F.pmod(F.xxhash64("point"), F.lit(groups)).cast("int").alias("part"),
                     F.lit(True).alias("asked"), "point", "code"))

    def meet(block: pa.Table) -> pa.Table:
        asking = block["asked"].to_numpy()
        codes = np.frombuffer(b"".join(block["code"].to_pylist()), np.int8).reshape(len(asking), -1).astype("f4")
        ids, queries = block["point"].to_numpy(), np.flatnonzero(asking)
        inside, own = codes[~asking], ids[~asking]
        rows = [(ids[queries[i:i + 256]][query], own[near], away.astype(float))
                for i in range(0, len(queries), 256)
                for query, near, away in [nearest_of(codes[queries[i:i + 256]], inside, k)]]
        query, point, away = map(np.concatenate, zip(*rows)) if rows else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query": query, "point": point, "away": away})

    found = (there.unionAll(asked).groupBy("curve", "block", "part")
             .applyInArrow(meet, "query long, point long, away double").groupBy("query", "point")
             .agg(F.min("away").alias("away")))
    order = Window.partitionBy("query").orderBy("away", "point")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query", "point"))


def nearest(vectors: DataFrame, id_name: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, <id_name>, score``: the ``k`` nearest other rows of each row
    for which ``is_query`` holds, nearest first, by Euclidean distance.

    Equal distances rank by id.  Rows without an id take no part, nor do vectors
    that are null or zero or hold null or endless entries.  Copies of a vector are
    neighbours at distance 0.  All vectors must be of one length.
    """
    reach_workers()
    rows = sound_vectors(vectors, id_name, vector, is_query)
    # No result holds more copies of one vector than this, so the others only ask.
    order = Window.partitionBy("digest").orderBy("id")
    firsts = materialize(rows.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1),
                         "vectors")
    asking = materialize(rows.where("asks").select("id", "digest"), "queries")
    heads = firsts.where("copy = 1").select(F.col("id").alias("point"), "vector", "digest")
    points = materialize(heads.join(asking.select("digest").distinct().withColumn("asks", F.lit(True)),
                                    "digest", "left").fillna(False, ["asks"]), "points")
    queries = points.where("asks")
    result = f"query_id long, rank int, `{id_name}` long, score double"
    sample = points.orderBy(F.xxhash64("point"), "point").limit(FITTED_VECTORS).select("vector").toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], result)
    curves = fit_curves(rows_of(sample["vector"].combine_chunks()))
    places = materialize(along_curves(points, curves), "places")
    window = fitted_window(points, places, queries, k)
    pairs = met_in_windows(points, places, queries, curves, window, MEASURED * (k + 1))

    own = queries.select(F.col("point").alias("query"), F.col("vector").alias("asked"),
                         F.col("digest").alias("asked_digest"))
    squares = F.zip_with("vector", "asked", lambda a, b: (a - b) * (a - b))
    score = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x))
    measured = (pairs.join(points, "point").join(own, "query")
                .select("query", "asked_digest", "digest", score.alias("score")))
    copies = firsts.select("digest", F.col("id").alias("found"))
    near = Window.partitionBy("query").orderBy("score", "found")
    best = (measured.join(copies, "digest").withColumn("rank", F.row_number().over(near))
            .where(F.col("rank") <= k + 1).select(F.col("asked_digest").alias("digest"), "found", "score"))
    last = Window.partitionBy("query_id").orderBy("score", "found")
    return (asking.select(F.col("id").alias("query_id"), "digest").join(best, "digest")
            .where("query_id != found").withColumn("rank", F.row_number().over(last))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(id_name), "score"))
