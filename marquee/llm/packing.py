"""Pack documents into training sequences of fixed length, wasting little.

Only the number of pieces of each length matters for the packing, so Spark
counts them and the plan is made over at most one row per length, whatever the
size of the corpus.  The plan first applies Martello and Toth's reduction: it
fixes sets of one or two lengths that are provably as good as any other way to
fill a sequence, above all pairs that fill it exactly.  What remains is packed
best fit first, longest pieces first.  A step of the plan fills many sequences
at once, and Spark then gives every piece its place by its rank among the pieces
of its length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from string import punctuation
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.rows import in_slices, quoted, sent
from marquee.session import materialize

#: Pieces of one length are ranked in groups of about this many rows.
RANKED_ROWS = 100_000


def little_endian(ids: list[int]) -> bytes:
    return pack_numbers(f"<{len(ids)}I", *ids)


def merge_ranks(vocabulary: dict[str, int], suffix: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes, a word's end as a blank.

    Such vocabularies write printable bytes as their own characters and all
    others as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {}
    for token, rank in vocabulary.items():
        stem = token.removesuffix(suffix)
        ranks[bytes(map(byte_of.__getitem__, stem)) + b" " * (stem != token)] = rank
    return ranks


class WordIds:
    """Token ids of words, as little-endian 32-bit numbers.

    The tokenizer must be a byte-level BPE that drops blanks and marks the ends
    of words, with its merges in the order of their ids.  Its own normaliser and
    pattern cut a text's new words into pieces, and tiktoken merges the pieces by
    the tokenizer's ranks, which gives the same ids in a fraction of the time.
    When ``LIMIT`` words are held, they become the old ones; words that come up
    again move over, and rare ones are lost.
    """

    LIMIT = 200_000

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer
        whole, parts = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
        model, cuts = parts["model"], parts["pre_tokenizer"]["pretokenizers"]
        if not model["end_of_word_suffix"] or cuts[1]["type"] != "ByteLevel":
            raise ValueError("the tokenizer must be a byte-level BPE that marks the ends of words")
        self.encode, self.normal = whole.encode, whole.normalizer.normalize_str
        self.cut = regex.compile(cuts[0]["pattern"]["Regex"]).sub
        ranks = merge_ranks(model["vocab"], model["end_of_word_suffix"])
        self.line_end = ranks[b"\n"]
        self.merged = tiktoken.Encoding("words", pat_str=r"\n|[^ \n]+ ", mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.known: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def of(self, text: bytes) -> bytes:
        if len(self.known) >= self.LIMIT:
            self.old, self.known = self.known, {}
        words = text.split()
        if new := set(words).difference(self.known):
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def learn(self, words: set[bytes]) -> None:
        again = [word for word in words if word in self.old]
        self.known.update(zip(again, map(self.old.__getitem__, again)))
        words.difference_update(again)
        new = [word for word in words if word.isascii() and b"<|" not in word]
        texts = [b"\n".join(new).decode().lower()] if new else []
        for word in words.difference(new):
            text = self.normal(word.decode())
            if text.strip(punctuation).isalpha() and b"<|" not in word:
                new.append(word)
                texts.append(text)
            else:  # Special tokens, and characters that libraries class differently.
                self.known[word] = little_endian(self.encode(word.decode(), add_special_tokens=False).ids)
        # One word a line, with a blank after each of its pieces.
        lines = self.cut(r"\g<0> ", "\n".join([*texts, ""]))
        ids = np.array(self.merged(lines), "<u4")
        stops = np.flatnonzero(ids == self.line_end) * 4
        data, starts = ids.tobytes(), [0, *(stops + 4).tolist()]
        self.known.update(zip(new, map(data.__getitem__, map(slice, starts, stops.tolist()))))


_WORDS: dict[int, WordIds] = {}


def token_ids(text: Column, tokenizer_file: str, lower_case: bool, end_id: int) -> Column:
    """The ids of ``text`` and then ``end_id``, four bytes each, little-endian.

    The driver reads the tokenizer's file and sends it along.  A tokenizer that
    ignores the case of letters allows ``lower_case``, which saves work.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = sent(file.read())
    end = little_endian([end_id])

    def encoded(texts: pa.Array) -> pa.Array:
        key = hash(tokenizer.value)
        if key not in _WORDS:
            _WORDS[key] = WordIds(tokenizer.value)
        ids = _WORDS[key].of
        # Special tokens are recognised in their own case only.
        return pa.array([ids(t.lower() if lower_case and b"<|" not in t else t) + end
                         for t in texts.to_pylist()], pa.binary())

    return F.arrow_udf(in_slices(encoded), "binary")(F.coalesce(text, F.lit("")).cast("binary"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_pieces(docs: DataFrame, tokenizer_file: str, window: int = 4096, end_id: int = 1,
                 lower_case: bool = True) -> DataFrame:
    """The documents as token ids, cut where they are longer than ``window``:
    ``doc_id, piece`` (from 0), ``start`` (tokens before it), ``length, ids``.

    Every document ends with ``end_id``, so a null or empty text is one piece of
    one token.  Repeated rows give repeated pieces.
    """
    step = 4 * window
    ids = docs.select(quoted("doc_id").alias("doc_id"),
                      token_ids(quoted("text"), tokenizer_file, lower_case, end_id).alias("all"))
    cuts = F.sequence(F.lit(0), F.floor((F.octet_length("all") - 1) / step).cast("int"))
    return (ids.select("doc_id", "all", F.explode(cuts).alias("piece"))
            .withColumn("ids", F.substring("all", F.col("piece") * step + 1, F.lit(step)))
            .select("doc_id", "piece", (F.col("piece").cast("long") * window).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


class Plan:
    """Which ranks of each length go to which sequences.

    ``slots[length]`` holds ``(first, times, sequence, offset)``: the pieces of
    rank ``first`` up to ``first + times`` go to ``sequence`` and the ones after
    it, one each, at ``offset``.
    """

    def __init__(self, counts: Mapping[int, int], window: int) -> None:
        self.window = window
        self.left = np.zeros(window + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used: dict[int, int] = defaultdict(int)
        self.slots: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        self.sequences = 0
        self.reduce()
        self.best_fit()

    def place(self, length: int, times: int, sequence: int, offset: int) -> None:
        self.slots[length].append((self.used[length], times, sequence, offset))
        self.used[length] += times
        self.left[length] -= times

    def fix(self, lengths: list[int], times: int) -> None:
        offset = 0
        for length in lengths:
            self.place(length, times, self.sequences, offset)
            offset += length
        self.sequences += times

    def reduce(self) -> None:
        """Fix every longest piece whose best partner dominates all others.

        A set dominates another if each of its pieces can stand for a group of
        the other's.  With ``room`` beside a piece, the largest partner that
        fits does so if it fills the room, if no two others fit, or if three
        never fit and no two are longer together than it.
        """
        for length in range(self.window, 0, -1):
            while self.left[length]:
                room = self.window - length
                self.left[length] -= 1
                there = np.flatnonzero(self.left[:room + 1])
                self.left[length] += 1
                if not len(there):
                    self.fix([length], 1 if length <= room else int(self.left[length]))
                    continue
                partner, least = int(there[-1]), int(there[0])
                if partner < room and 2 * least <= room and not (
                        3 * least > room and self.longest_two(there, room) <= partner):
                    break
                n = int(self.left[length])
                self.fix([length, partner],
                         n // 2 if partner == length else min(n, int(self.left[partner])))

    @staticmethod
    def longest_two(lengths: np.ndarray, room: int) -> int:
        """The longest that two of the lengths are together within ``room``."""
        firsts = lengths[lengths <= room - lengths[0]]
        seconds = lengths[np.searchsorted(lengths, room - firsts, "right") - 1]
        return int((firsts + seconds).max())

    def best_fit(self) -> None:
        """Longest first, put each piece where it leaves the least room."""
        rooms: list[int] = []
        open_: dict[int, list[tuple[int, int]]] = defaultdict(list)

        def leave(room: int, sequence: int, times: int) -> None:
            if times and room:
                if not open_[room]:
                    insort(rooms, room)
                open_[room].append((sequence, times))

        for length in range(self.window, 0, -1):
            while n := int(self.left[length]):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    sequence, times = open_[room].pop()
                    if not open_[room]:
                        rooms.pop(at)
                else:
                    room, sequence, times = self.window, self.sequences, -(-n // (self.window // length))
                    self.sequences += times
                each = room // length
                full, rest = min(times, n // each), 0
                for k in range(each):
                    if full:
                        self.place(length, full, sequence, self.window - room + k * length)
                leave(room - each * length, sequence, full)
                if full < times:
                    rest = n - full * each
                    for k in range(rest):
                        self.place(length, 1, sequence + full, self.window - room + k * length)
                    leave(room - rest * length, sequence + full, 1)
                    leave(room, sequence + full + 1, times - full - 1)


def pack(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: places in sequences of at
    most ``window`` tokens, without gaps from offset 0.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``window``) and
    may carry more columns.  Repeated pieces get places of their own.  No pieces
    give no sequences.
    """
    stored = materialize(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    plan = Plan(counts, window)
    slots = stored.sparkSession.createDataFrame(
        [(length, slots) for length, slots in plan.slots.items()],
        "length bigint, slots array<struct<first:bigint,times:bigint,sequence:bigint,offset:bigint>>")

    groups = F.lit(1 + sum(counts.values()) // RANKED_ROWS)
    grouped = stored.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), groups))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (grouped.withColumn("rank", F.row_number().over(own) - 1)
              .join(firsts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first")))
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank"))
                    & (F.col("rank") < s["first"] + s["times"]))[0]
    # At most one row for each length up to the window.
    return (ranked.join(F.broadcast(slots), "length").withColumn("slot", slot)
            .select(*[quoted(c) for c in pieces.columns],
                    (F.col("slot.sequence") + F.col("rank") - F.col("slot.first")).alias("sequence_id"),
                    F.col("slot.offset").alias("offset")))
