"""Shuffle documents into shards whose row counts differ by one at most.

The rows are first dealt into partitions of bounded size.  A communication
matrix says how many rows each partition sends to each shard.  It has the law
that a uniform shuffle would give: hypergeometric, with the partition sizes and
the shard sizes as its exact sums.  It is drawn by halving: the matrix of a
range of partitions is split between the range's two halves, until each
partition has its own row.  Every partition is then permuted and cut by its
row of the matrix, the parts are exchanged, and each shard is permuted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.draws import hypergeometric, uniform
from marquee.llm.rows import packed, quoted, unpacked
from marquee.session import materialize

#: Rounds of the permutation within a shard; mixing needs a few times the bits of a place.
ROUNDS = 64


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Row counts that add up to ``rows`` and differ by one at most."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def running(values: Column) -> Column:
    """The running sums of an array."""
    return F.transform(F.sequence(F.lit(1), F.size(values)),
                       lambda i: F.aggregate(F.slice(values, F.lit(1), i), F.lit(0).cast("long"),
                                             lambda a, x: a + x))


def communication_matrix(spark: SparkSession, sizes: DataFrame, partitions: int,
                         shards: list[int], seed: int) -> DataFrame:
    """``part, ends, starts`` for each of ``partitions`` (a power of two).

    ``sizes`` holds ``part, rows``, one row for each partition that has any.
    Of a partition's permuted rows, those before ``ends[0]`` go to shard 0, the
    next up to ``ends[1]`` to shard 1, and so on; ``starts`` counts the rows
    that earlier partitions send to each shard.
    """
    zeros = F.array_repeat(F.lit(0).cast("long"), len(shards))
    level = (spark.range(partitions).withColumnRenamed("id", "part").join(sizes, "part", "left")
             .agg(F.array_sort(F.collect_list(F.struct("part", F.coalesce("rows", F.lit(0)).alias("rows"))))
                  .getField("rows").alias("counts"))
             .select(F.lit(0).cast("long").alias("part"), "counts",
                     F.array(*[F.lit(n).cast("long") for n in shards]).alias("sent"),
                     zeros.alias("starts")))
    half = partitions // 2
    while half:
        if half * half <= partitions < 4 * half * half:
            level = level.repartition("part")
        left = F.slice("counts", 1, half)
        add = lambda a, x: a + x
        draws = F.aggregate(
            F.sequence(F.lit(1), F.lit(len(shards))),
            F.struct(F.aggregate("sent", F.lit(0).cast("long"), add).alias("total"),
                     F.aggregate(left, F.lit(0).cast("long"), add).alias("open"),
                     F.array().cast("array<bigint>").alias("drawn")),
            lambda a, s: _next_shard(a, F.element_at("sent", s),
                                     uniform(F.lit(seed), F.lit(half), F.col("part"), s)),
            lambda a: a.drawn)
        level = level.withColumn("drawn", draws).select(F.explode(F.array(
            F.struct("part", left.alias("counts"), F.col("drawn").alias("sent"), "starts"),
            F.struct((F.col("part") + half).alias("part"),
                     F.slice("counts", half + 1, half).alias("counts"),
                     F.zip_with("sent", "drawn", lambda a, b: a - b).alias("sent"),
                     F.zip_with("starts", "drawn", add).alias("starts")))).alias("n")).select("n.*")
        half //= 2
    return level.select("part", running(F.col("sent")).alias("ends"), "starts")


def _next_shard(state: Column, size: Column, u: Column) -> Column:
    """Draw how many of a shard's ``size`` rows come from the left half, given
    what the shards before it have taken."""
    drawn = hypergeometric(u, state.total, size, state.open)
    return F.transform(F.array(drawn), lambda n: F.struct(
        (state.total - size).alias("total"), (state.open - n).alias("open"),
        F.array_append(state.drawn, n).alias("drawn")))[0]


def permuted(place: Column, size: Column, *keys: Column) -> Column:
    """Where a permutation of ``0..size-1``, chosen by the keys, puts a place.

    Each round pairs every place with its mirror about a random centre and
    swaps the pair or not, so the result is a permutation for any size.
    """
    def round_(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*keys, i), size) - x, size)
        swap = F.xxhash64(F.greatest(x, other), *keys, i).bitwiseAND(F.lit(1).cast("long")) == 1
        return F.when(swap, other).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, round_)


def shard_documents(docs: DataFrame, shards: int, seed: int = 29,
                    rows_per_partition: int = 8192) -> DataFrame:
    """``docs`` shuffled into ``shards`` shards, with ``shard`` and ``slot``,
    the row's place in its shard from 0 without gaps.

    Rows leave the operator sorted by shard and slot, a shard being cut over as
    many tasks as its size needs.  Null ids and texts and repeated rows are
    placed like any other; equal rows may swap places.  With fewer rows than
    shards, some shards stay empty.  Columns of ``docs`` named ``shard`` or
    ``slot`` are replaced.
    """
    spark = docs.sparkSession
    total = docs.count()
    partitions = 1 << max(0, -(-total // rows_per_partition) - 1).bit_length()
    row = F.xxhash64(quoted("doc_id"), quoted("text"))
    part = F.pmod(F.xxhash64(F.lit(seed), row), F.lit(partitions))
    sizes = docs.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    wanted = shard_sizes(total, shards)
    matrix = materialize(communication_matrix(spark, sizes, partitions, wanted, seed), "shard-matrix")

    local = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed + 1), "row"), "row")
    cut = (docs.select(packed(docs).alias("doc"), part.alias("part"), row.alias("row"))
           .withColumn("rank", F.row_number().over(local).cast("long") - 1)
           .join(matrix, "part")
           .withColumn("shard", F.size(F.filter("ends", lambda e: e <= F.col("rank")))))
    before = F.when(F.col("shard") > 0, F.element_at("ends", F.greatest("shard", F.lit(1)))).otherwise(0)
    place = F.get("starts", F.col("shard")) + F.col("rank") - before
    size = F.lit(total // shards) + (F.col("shard") < total % shards).cast("long")
    slot = permuted(place, size, F.lit(seed), F.col("shard"))
    return (cut.select("doc", "shard", slot.alias("slot"))
            .withColumn("block", F.floor(F.col("slot") / rows_per_partition))
            .repartition("shard", "block").sortWithinPartitions("shard", "slot")
            .select(*unpacked(docs, "doc", ["shard", "slot"])))
