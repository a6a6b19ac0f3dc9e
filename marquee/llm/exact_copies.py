"""Exact deduplication by naming blocks.

Every text is cut into blocks of fixed size.  The different blocks are sorted
and numbered, and a block's number is its name.  Adjacent names are then paired
and the different pairs numbered in the same way, until each document has one
name.  Documents with equal names have equal texts: names stand for contents
that were compared, not for hashes.

Only the first numbering moves texts, and each different block once for every
task that holds it, so thousands of copies cost little more than one.  Rows find
their block's name by a 128-bit hash.  While the blocks are sorted, all contents
behind one hash are compared; should two differ, hashing starts again with
another seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import quoted
from marquee.session import materialize

BLOCK_BYTES = 4096


def normalised(text: Column) -> Column:
    """``text`` with every run of blanks as one space; null is empty.

    The pattern leaves out single spaces, which are right already.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def blocks(text: Column, size: int) -> Column:
    """The bytes of ``text`` in blocks of ``size``; an empty text is one block."""
    data = text.cast("binary")
    last = F.greatest(F.lit(0), F.ceil(F.octet_length(text) / size).cast("int") - 1)
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring(data, i * size + 1, F.lit(size)))


def block_key(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"),
                    F.xxhash64(F.lit(seed + 1), block, F.lit(seed)).alias("b"))


def numbered(different: DataFrame, by: Sequence[str]) -> DataFrame:
    """``different`` rows sorted within each task and numbered as ``name``,
    stored so that the numbers stay as they are."""
    return materialize(different.sortWithinPartitions(*by)
                       .withColumn("name", F.monotonically_increasing_id()), "names")


def block_names(texts: DataFrame, size: int, seed: int = 0) -> tuple[DataFrame, int]:
    """``key, name`` for every different block, and the seed of the keys."""
    while True:
        held = (texts.select(F.explode(blocks(F.col("normal"), size)).alias("block"))
                .select(block_key(F.col("block"), seed).alias("key"), "block")
                .groupBy("key").agg(F.size(F.collect_set("block")).alias("contents")))
        names = numbered(held, ["key"])
        if not names.where("contents > 1").head(1):
            return names.select("key", "name"), seed
        seed += 2


def exact_copies(docs: DataFrame, carry: Sequence[Column] = (),
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the ``carry`` columns, and

    * ``keep_id``: the smallest ``doc_id`` among equal texts,
    * ``group_size``: how many rows have this text,
    * ``kept``: whether this row is the one of its group to keep.

    Texts are equal if they are after every run of blanks is made one space; a
    null text equals an empty one.  Of rows that share text and ``doc_id``, one
    is kept.  A null ``doc_id`` comes after all others.  ``carry`` holds slim
    columns over ``docs``, such as digests; the texts are not returned.
    """
    texts = docs.select(normalised(quoted("text")).alias("normal"))
    names, seed = block_names(texts, block_bytes)
    # The normalised text is a column of its own, or every block would make it anew.
    keys = F.transform(blocks(F.col("normal"), block_bytes), lambda b: block_key(b, seed))
    heads = materialize(
        docs.select(quoted("doc_id").alias("doc_id"), *carry, normalised(quoted("text")).alias("normal"))
        .withColumn("keys", keys).drop("normal")
        .withColumn("row", F.monotonically_increasing_id()), "text-keys")

    names = names.select("key", "name")
    parts = (heads.select("row", F.size("keys").alias("blocks"), F.posexplode("keys").alias("pos", "key"))
             .join(names, "key").select("row", "blocks", "pos", "name"))
    whole = parts.where("blocks = 1").select("row", "blocks", "name")
    longest = heads.agg(F.max(F.size("keys"))).first()[0] or 1
    parts, length = parts.where("blocks > 1"), 1
    while length < longest:
        length *= 2
        pairs = materialize(
            parts.groupBy("row", "blocks", F.floor(F.col("pos") / 2).alias("pos"))
            .agg(F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                 F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1))
                 .alias("right")), "name-pairs")
        named = numbered(pairs.select("left", "right").distinct(), ["left", "right"])
        parts = pairs.join(named, ["left", "right"]).select("row", "blocks", "pos", "name")
        whole = whole.unionByName(parts.where(F.col("blocks") <= length).drop("pos"))
        parts = parts.where(F.col("blocks") > length)

    rows = heads.drop("keys").join(whole, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = rows.groupBy("blocks", "name").agg(first.alias("first"),
                                                F.count(F.lit(1)).alias("group_size"))
    return (rows.join(groups, ["blocks", "name"])
            .withColumn("keep_id", F.col("first.doc_id"))
            .withColumn("kept", F.col("row") == F.col("first.row"))
            .drop("row", "blocks", "name", "first"))
