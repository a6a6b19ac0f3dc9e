"""Near-duplicate groups by min-max hashing.

Each document's word shingles are hashed under many permutations, and both the
smallest and the largest value are kept, so each permutation gives two signature
values for one evaluation.  Documents that agree in a band of values are
candidates.  Whole candidate groups are then compared on their full shingle
sets, by products of incidence matrices, so no link between two documents of a
group is lost and no list of pairs is made.

Documents with the same shingles form one class that is compared once.  Large
groups are cut into blocks that share some anchors.  Only the documents that the
anchors do not join to the group's main part are then compared with all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.rows import in_slices, quoted, sent
from marquee.llm.shingles import mixed, shingle_set
from marquee.session import materialize

#: Signature values in a band, and bands.  A pair at similarity 0.8 shares no
#: band with a probability of 5 in a million.
BAND_VALUES, BANDS = 6, 40
#: Documents that are compared at once, and anchors that large groups share.
BLOCK, ANCHORS = 256, 32
#: Shingles that are hashed under all permutations at once.
HASHED = 1024
#: Columns of an incidence matrix that are multiplied at once.
COLUMNS = 8192

_random = np.random.default_rng(9)
#: Odd factors permute the 32-bit numbers.
PERMUTATIONS = _random.integers(0, 2 ** 31, BANDS * BAND_VALUES // 2, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
FACTORS = _random.integers(0, 2 ** 63, BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set of shingles."""
    again = shingles * (shingles >> np.uint64(32) | np.uint64(1))
    return np.array([shingles.sum(dtype=np.uint64), again.sum(dtype=np.uint64)]).tobytes()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """A hash for each band of the set's min-max signature."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least, most = np.full(len(PERMUTATIONS), 2 ** 32 - 1, np.uint32), np.zeros(len(PERMUTATIONS), np.uint32)
    for first in range(0, len(short), HASHED):
        values = np.multiply.outer(PERMUTATIONS, short[first:first + HASHED])
        np.minimum(least, values.min(axis=1), out=least)
        np.maximum(most, values.max(axis=1), out=most)
    bands = np.stack([least, most], axis=1).reshape(BANDS, BAND_VALUES)
    return mixed((bands * FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, key, bands``; texts without words have no key."""
    kind = pa.struct({"n_shingles": pa.int64(), "key": pa.binary(), "bands": pa.list_(pa.int64())})

    def signed(column: pa.Array) -> pa.Array:
        rows = []
        for text in column.to_pylist():
            found = shingle_set(text, size)
            rows.append((len(found), set_key(found), band_keys(found)) if len(found) else (0, None, None))
        return pa.array([dict(zip(("n_shingles", "key", "bands"), row)) for row in rows], kind)

    sent(None)
    sign = F.arrow_udf(in_slices(signed), "n_shingles bigint, key binary, bands array<bigint>")
    text = F.coalesce(quoted("text"), F.lit("")).cast("binary")
    return docs.select(quoted("doc_id").alias("doc_id"), sign(text).alias("s")).select("doc_id", "s.*")


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``node, root`` of the classes that bands connect."""
    bands = classes.select("key", F.posexplode("bands").alias("band", "value"))
    shared = (bands.groupBy("band", "value").agg(F.min("key").alias("b"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    return components(bands.join(shared, ["band", "value"]).select(F.col("key").alias("a"), "b"))


def links(table: pa.Table, percent: int) -> pa.Table:
    """Edges that join the similar documents of a cell: ``a, b``.

    ``table`` has ``node, label, asks, shingles``.  Rows that ask are compared
    with all rows.  Rows with equal labels are joined already; an edge is given
    only where it joins two parts.
    """
    nodes, labels = table["node"].to_pylist(), table["label"].to_pylist()
    asks = np.flatnonzero(table["asks"].to_numpy())
    lists = table["shingles"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(nodes)), sizes)
    _, column, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(asks), len(nodes)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        holds = np.zeros((len(nodes), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        common += holds[asks] @ holds.T
    near = 100 * common >= percent * (sizes[asks, None] + sizes[None, :] - common)
    part = np.unique(np.array(labels, object), return_inverse=True)[1]
    edges = []
    for i, similar in zip(asks, near):
        parts, where = np.unique(part[similar], return_index=True)
        others = np.flatnonzero(similar)[where][parts != part[i]]
        edges += [(nodes[i], nodes[j]) for j in others]
        part[np.isin(part, parts)] = part[i]
    return pa.table({"a": pa.array([a for a, _ in edges], pa.binary()),
                     "b": pa.array([b for _, b in edges], pa.binary())})


def compared(cells: DataFrame, cell: list[str], percent: int) -> DataFrame:
    """The edges of all cells, which are groups of rows with equal ``cell``."""
    rows = cells.select(*cell, "node", "label", "asks", "shingles")
    return materialize(rows.groupBy(*cell).applyInArrow(lambda t: links(t, percent), "a binary, b binary"),
                       "links")


def similar_groups(members: DataFrame, percent: int) -> DataFrame:
    """``node, root`` of the groups that similar documents form, out of
    ``members``: ``root`` (their candidate group), ``node``, ``shingles``."""
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = members.join(sizes, "root").withColumn("blocks", blocks)
    draw = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "node"), n.cast("long")).cast("int")
    everywhere = (F.col("blocks") > 1) & (draw(1, F.col("n")) < ANCHORS)
    cells = placed.withColumn("block", F.explode(
        F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(draw(2, F.col("blocks"))))))
    edges = compared(cells.withColumn("label", F.col("node")).withColumn("asks", F.lit(True)),
                     ["root", "block"], percent)
    found = components(edges)

    large = placed.where("blocks > 1")
    if not large.select("root").head(1):
        return found
    # Nodes apart from their group's largest part are compared with all others.
    parted = materialize(
        large.join(found.select("node", F.col("root").alias("part")), "node", "left")
        .select("root", "node", "blocks", "n", "shingles", F.coalesce("part", "node").alias("label")), "parts")
    main = (parted.groupBy("root", "label").agg(F.count(F.lit(1)).alias("size"))
            .groupBy("root").agg(F.max_by("label", F.struct("size", "label")).alias("main")))
    apart = parted.join(main, "root").where("label != main").drop("main")
    asking = apart.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("askers"))
    span = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = (apart.join(asking, "root").withColumn("i", draw(3, F.col("askers")))
            .withColumn("j", span(F.col("blocks"))).withColumn("asks", F.lit(True)))
    right = (parted.join(asking, "root").withColumn("j", draw(4, F.col("blocks")))
             .withColumn("i", span(F.col("askers"))).withColumn("asks", F.lit(False)))
    more = compared(left.unionByName(right), ["root", "i", "j"], percent)
    return components(edges.union(more))


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (different ones)
    and ``component_id``, the smallest ``doc_id`` that links reach from it.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` hundredths or more.  Shingles ignore the case of A-Z; a text with
    fewer than ``shingle_words`` words is one shingle.  Null, empty and blank
    texts have none and stay alone, with their own ``doc_id``.  Rows without
    ``doc_id`` are grouped too; a group of such rows only has a null id.
    """
    signed = materialize(signatures(docs, shingle_words), "signatures")
    classes = materialize(signed.where("key is not null").groupBy("key")
                          .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "classes")
    groups = candidate_groups(classes)
    wanted = groups.join(classes.select("key", "doc_id"), F.col("node") == F.col("key")).drop("key")

    kind = pa.struct({"key": pa.binary(), "shingles": pa.list_(pa.int64())})

    def full_sets(column: pa.Array) -> pa.Array:
        found = [shingle_set(text, shingle_words) for text in column.to_pylist()]
        return pa.array([{"key": set_key(s), "shingles": s.view(np.int64)} for s in found], kind)

    full = F.arrow_udf(in_slices(full_sets), "key binary, shingles array<bigint>")
    bodies = docs.select(quoted("doc_id").alias("of_doc"),
                         F.coalesce(quoted("text"), F.lit("")).cast("binary").alias("text"))
    members = materialize(
        bodies.join(wanted, F.col("of_doc").eqNullSafe(F.col("doc_id")))
        .select("root", "node", full("text").alias("set")).where("set.key = node")
        .select("root", "node", "set.shingles"), "shingle-sets")
    found = similar_groups(members, percent)

    named = (classes.select("key", "doc_id").join(found, F.col("key") == F.col("node"), "left")
             .select("key", "doc_id", F.coalesce("root", "key").alias("root")))
    least = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    ids = named.join(least, "root").select("key", "component_id")
    grouped = signed.where("key is not null").join(ids, "key")
    alone = signed.where("key is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return grouped.select(*columns).union(alone.select(*columns))
