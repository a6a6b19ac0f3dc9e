"""Mine phrases whose words keep company more often than chance.

Every run of words is hashed by prefix polynomials: with running sums of
``code * base ** place`` over the bytes of a text, and then over the hashes of
its words, the fingerprint of any run is one difference and one product.  Spark
adds up the fingerprints, one length after the other.  A phrase can only be
frequent if the shorter ones in it are, so a filter of frequent fingerprints
thins out the next length before it is shuffled.

Two phrases may share a fingerprint.  So the frequent ones, and only these, are
then read from the places where they occur and counted again by their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.rows import LETTERS, quoted, sent
from marquee.session import materialize

#: Marks that end a piece of text; no phrase goes past them.
STOPS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Bytes of text that are hashed at a time.
SLICE = 2_000_000
#: Counted texts that a task holds to add up equal ones before it hands them on.
HELD = 300_000
#: Bits of the filter of frequent fingerprints: 16 for each, within these bounds.
#: A full filter lets more through, which costs time and no phrases.
LEAST_BITS, MOST_BITS = 2 ** 20, 2 ** 29

KIND = np.zeros(256, np.uint8)
KIND[list(BLANKS)], KIND[list(STOPS)] = 1, 2
LOWER = bytes.maketrans(LETTERS.encode(), LETTERS.lower().encode())
TO_BLANK = bytes.maketrans(BLANKS + STOPS, b" " * len(BLANKS + STOPS))
WORD_END = re.compile(b"[" + re.escape(BLANKS + STOPS) + b"]")
CODES = np.random.default_rng(7).integers(1, 2 ** 64, 256, np.uint64)
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1B54A32D192ED03


def run_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int) -> np.ndarray:
    """The polynomial of ``values[start:stop]``, modulo 2 ** 64, of each run."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.full((2, len(values)), np.array([[base], [pow(base, -1, 2 ** 64)]], np.uint64))
    powers[:, 0] = 1
    powers, inverses = np.cumprod(powers, axis=1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers)))
    mixed = (sums[stops] - sums[starts]) * inverses[starts]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


class Slice:
    """Part of a text with its words; the last ones may only end phrases."""

    def __init__(self, text: bytes, own: int, language: str) -> None:
        self.text = text
        data = np.frombuffer(text, np.uint8)
        kind = KIND[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([1], kind, [1])) == 0))
        self.starts, self.stops = edges[::2], edges[1::2]
        self.own = int(np.searchsorted(self.starts, own))
        self.piece = np.cumsum(kind == 2)[self.starts]
        self.words = run_hashes(CODES[data], self.starts, self.stops, BYTE_BASE)
        self.seed = int.from_bytes(blake2b(language.encode(), digest_size=8).digest())

    def phrases(self, size: int, beyond: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the fingerprint of each run of ``size`` words that
        starts in the slice's own words or up to ``beyond`` words later."""
        first = np.arange(min(self.own + beyond, max(0, len(self.starts) - size + 1)))
        first = first[self.piece[first] == self.piece[first + size - 1]]
        return first, run_hashes(self.words, first, first + size, WORD_BASE) ^ np.uint64(self.seed)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, the same for equal ones, and the different words in its order."""
        ends = np.append(0, np.cumsum(self.stops - self.starts)).astype(np.int32)
        letters = self.text.translate(None, BLANKS + STOPS)
        words = pa.Array.from_buffers(pa.binary(), len(self.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        found = words.dictionary_encode()
        return found.indices.to_numpy().astype(np.int64), found.dictionary


def slices(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[tuple[str, Slice]]:
    """The texts of each language in slices, each with ``reach`` words more."""
    word = b"[" + BLANKS + b"]+[^" + re.escape(BLANKS + STOPS) + b"]+"
    more = re.compile(b"(?:" + word + b"){0,%d}" % reach)
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(language, []).append(text)
        for language, parts in texts.items():
            text, at = b"\n".join(parts).translate(LOWER), 0
            while at < len(text):
                cut = WORD_END.search(text, at + SLICE)
                end = cut.start() if cut else len(text)
                yield language, Slice(text[at:more.match(text, end).end()], end - at, language)
                at = end


class Filter:
    """Which fingerprints may be frequent; it never misses one that is."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits, self.last = bits, np.uint64(len(bits) * 64 - 1)

    def holds(self, found: np.ndarray) -> np.ndarray:
        at = found & self.last
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def frequent_filter(frequent: DataFrame) -> Filter:
    """A filter of the fingerprints in ``frequent``, of bounded size."""
    size = LEAST_BITS
    while size < min(MOST_BITS, 16 * frequent.count()):
        size *= 2
    at = F.col("fingerprint").bitwiseAND(size - 1)
    bit = F.expr(f"shiftleft(1L, cast((fingerprint & {size - 1}) & 63 as int))")
    rows = (frequent.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
            .toArrow())
    bits = np.zeros(size // 64, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return Filter(bits.view(np.uint64))


def added_up(counts: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The counts in the last column, added up where all others are equal, some tables at a time."""
    def together() -> list[pa.RecordBatch]:
        *keys, n = held[0].column_names
        sums = pa.concat_tables(held).group_by(keys, use_threads=False).aggregate([(n, "sum")])
        return sums.select([*keys, n + "_sum"]).rename_columns([*keys, n]).to_batches()

    held: list[pa.Table] = []
    for table in counts:
        held.append(table)
        if sum(map(len, held)) >= HELD:
            yield from together()
            held = []
    if held:
        yield from together()


def count_fingerprints(texts: DataFrame, size: int, shorter: Broadcast) -> DataFrame:
    """``fingerprint, n`` of the runs of ``size`` words in which all shorter runs
    may be frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in slices(batches, size - 1):
            first, found = part.phrases(size)
            if size > 1:
                may_be = np.zeros(len(part.starts), bool)
                inner, parts = part.phrases(size - 1, beyond=1)
                may_be[inner] = shorter.value.holds(parts)
                found = found[may_be[first] & may_be[first + 1]]
            values, n = np.unique(found, return_counts=True)
            yield pa.record_batch({"fingerprint": values.view(np.int64), "n": n.astype(np.int64)})

    return (texts.mapInArrow(count, "fingerprint long, n long")
            .groupBy("fingerprint").agg(F.sum("n").alias("n")))


def count_texts(texts: DataFrame, filters: Broadcast) -> DataFrame:
    """``lang, phrase, size, f``: the runs of words that pass the filters, counted
    by their text.  The empty phrase counts all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for language, part in slices(batches, len(filters.value) - 1):
            ids, words = part.numbered()
            runs, names = np.zeros(len(ids), np.int64), 1
            found = [(pa.array([""]), 0, np.array([part.own]))]
            for size, frequent in enumerate(filters.value, 1):
                # A run is named by the run without its last word, and that word.
                if names * len(words) >= 2 ** 63:
                    runs, names = np.unique(runs, return_inverse=True)[1], len(runs)
                runs, names = runs[:max(0, len(ids) - size + 1)] * len(words) + ids[size - 1:], names * len(words)
                first, fingerprints = part.phrases(size)
                first = first[frequent.holds(fingerprints)]
                _, at, n = np.unique(runs[first], return_index=True, return_counts=True)
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(ids[first[at] + i])) for i in range(size)], b" ")
                found.append((phrase.cast(pa.string()), size, n))
            for phrase, size, n in found:
                yield pa.table({"lang": pa.repeat(language, len(n)), "phrase": phrase,
                                "size": pa.repeat(pa.scalar(size, pa.int32()), len(n)), "f": n.astype(np.int64)})

    return (texts.mapInArrow(lambda batches: added_up(count(batches)), "lang string, phrase string, size int, f long")
            .groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")))


def frequent_phrases(docs: DataFrame, min_count: int = 10, max_words: int = 3) -> DataFrame:
    """``lang, phrase, size, f``: all phrases of up to ``max_words`` words that
    occur ``min_count`` times in a language, and how often; the empty phrase has
    the number of all words.

    ``docs`` needs ``text`` and ``lang``.  A null text is empty, and a null
    language is ``und``.  A-Z are lower-cased; words are split at blanks and tabs,
    and phrases end at punctuation and line ends.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(quoted("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(quoted("text"), F.lit("")).cast("binary").alias("text"))
    filters: list[Filter] = []
    for size in range(1, max_words + 1):
        shorter = filters[-1] if filters else None
        counted = count_fingerprints(texts, size, sent(shorter)).where(F.col("n") >= min_count)
        filters.append(frequent_filter(materialize(counted.select("fingerprint"), "fingerprints")))
    counted = count_texts(texts, sent(filters)).where((F.col("f") >= min_count) | (F.col("size") == 0))
    return materialize(counted, "phrases")


def collocations(docs: DataFrame, min_count: int = 10, max_words: int = 3, top: int = 2000,
                 covered_percent: int = 50) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two words or more that occurs ``a`` times is cut where it holds
    together least: its parts occur ``l`` and ``r`` times, and ``score`` is a * a /
    (l * r) in millionths, rounded down.  ``n`` counts the language's words.  A
    phrase gives way to a longer one around it that occurs ``covered_percent`` as
    often or more.  Equal scores rank by ``a``, then by the phrase.  ``docs`` is
    read as in :func:`frequent_phrases`; without frequent phrases there are no rows.
    """
    phrases = frequent_phrases(docs, min_count, max_words)
    counts = phrases.select("lang", "phrase", "f")
    found = phrases.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"),
                                             F.split("phrase", " ").alias("words"))

    def run(first: str, count: str) -> F.Column:
        return F.array_join(F.slice("words", F.expr(first), F.expr(count)), " ")

    cuts = (found.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", run("1", "k").alias("left"),
                    run("k + 1", "size(words) - k").alias("right"))
            .join(counts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(counts.toDF("lang", "right", "r"), ["lang", "right"]))
    # Products pass 64 bits; the quotient is a million at most.
    share = F.expr("(1000000BD * a * a) div (cast(l as decimal(19)) * r)")
    weakest = (cuts.select("lang", "phrase", "a", F.struct(share.alias("score"), "k", "l", "r").alias("cut"))
               .groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")))

    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),"
                   " i -> array_join(slice(words, i, n), ' '))))")
    around = (found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    totals = phrases.where("size = 0").select("lang", F.col("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
