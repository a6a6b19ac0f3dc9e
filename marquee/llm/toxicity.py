"""Score documents for toxicity, seeing through disguised spelling.

Disguised words are read as the output of a noisy channel: a writer means a word
and replaces letters by look-alikes, repeats letters or puts marks and blanks
between them.  Each disguised token becomes a lattice of the letters that every
character can stand for, and the Viterbi algorithm finds the path that is
likeliest under a character model of the whole corpus.  A logistic regression
then scores the restored words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import quoted, sent

#: Letters that a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "i", "|": "li", "+": "t", "*": "aeiou"}
#: Marks that writers put between the letters of a word.
SPACERS = b".-_*~"
#: Natural logarithms of what a disguise costs: a look-alike, a letter said again.
SWAP_COST, REPEAT_COST = -1.0, -0.5

CLASSES = 28
"""Character classes: word edge, a to z, and the bytes of any other letter."""
CLASS = np.zeros(256, np.int64)
CLASS[97:123] = CLASS[65:91] = np.arange(1, 27)
CLASS[128:] = 27

LETTER = rb"[a-z\x80-\xff]"
WORD = re.compile(LETTER + rb"+")
DISGUISED = re.compile(LETTER + rb"[0-9@$!|+*]|[0-9@$!|+*]" + LETTER + rb"|([a-z])\1\1")
DECORATION = re.compile(rb"^[^a-z0-9@$\x80-\xff]+|[^a-z0-9@$\x80-\xff]+$|^([@$])\1+|([@$])\2+$")
REPEATED = re.compile(rb"(.)\1\1+", re.DOTALL)
SPELT = re.compile(rb"(?<![^\s])(?:[a-z0-9@$!]\s){3,}[a-z0-9@$!](?![^\s])")
FEATURES = 1 << 20
TOKENS_KEPT = 400_000


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a character class after the two before it, counted
    over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                c = CLASS[np.frombuffer(text.as_buffer() or b"", np.uint8)]
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:],
                                     minlength=len(total)) if len(c) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.record_batch({"code": seen, "n": total[seen]})

    texts = docs.select(quoted("text").cast("binary").alias("text")).where("text is not null")
    counted = (texts.mapInArrow(count, "code bigint, n bigint")
               .groupBy("code").agg(F.sum("n").alias("n")).collect())
    counts = np.full(CLASSES ** 3, 0.1)
    for row in counted:
        counts[row["code"]] += row["n"]
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Finds the words that tokens stand for, under a character model."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model.tolist()

    def words(self, token: bytes) -> list[bytes]:
        """The words in a lower-case token, restored where it is disguised."""
        bare = DECORATION.sub(b"", token)
        parts = [p for p in re.split(rb"[" + re.escape(SPACERS) + rb"]+", bare) if p]
        if len(parts) > 2 and max(map(len, parts)) == 1:
            bare = b"".join(parts)
        elif not DISGUISED.search(bare):
            return WORD.findall(bare)
        return [self.decode(bare)]

    def decode(self, token: bytes) -> bytes:
        """The likeliest path through the token's lattice of letters."""
        paths = {(0, 0): (0.0, b"")}
        again = {i for run in REPEATED.finditer(token) for i in range(run.start() + 1, run.end())}
        for at, byte in enumerate(token):
            char = chr(byte)
            letters = [(char.encode("latin-1"), 0.0)] if CLASS[byte] else []
            letters += [(x.encode(), SWAP_COST) for x in LOOKALIKES.get(char, "")]
            new: dict[tuple[int, int], tuple[float, bytes]] = {}
            for (a, b), (cost, word) in paths.items():
                row = self.model[a][b]
                for letter, price in letters:
                    c = int(CLASS[letter[0]])
                    total = cost + price + row[c]
                    if total > new.get((b, c), (-inf,))[0]:
                        new[b, c] = (total, word + letter)
                if at in again or not letters or byte in SPACERS:
                    total = cost + REPEAT_COST
                    if total > new.get((a, b), (-inf,))[0]:
                        new[a, b] = (total, word)
            paths = new
        return max((cost + self.model[a][b][0], word) for (a, b), (cost, word) in paths.items())[1]


def features_of(word: bytes) -> Iterator[int]:
    """Hashed features: the word, and its first letters, which words of one
    stem share."""
    if len(word) > 3:
        yield zlib.crc32(word) % FEATURES
    for n in (6, 9):
        if len(word) > n:
            yield zlib.crc32(b"^" + word[:n]) % FEATURES


class TokenFeatures(dict):
    """The features of tokens, each worked out once while it is remembered."""

    def __init__(self, model: np.ndarray, wanted: dict[int, int] | None = None) -> None:
        self.restorer, self.wanted = Restorer(model), wanted

    def __missing__(self, token: bytes) -> tuple[int, ...]:
        if len(self) >= TOKENS_KEPT:
            self.clear()
        found = {f for word in self.restorer.words(token) for f in features_of(word)}
        if self.wanted is not None:
            found = {self.wanted[f] for f in found if f in self.wanted}
        self[token] = result = tuple(found)
        return result

    def of(self, text: bytes) -> set[int]:
        text = text.lower()
        tokens = set(text.split())
        tokens.update(b"".join(m.group().split()) for m in SPELT.finditer(text))
        return set().union(*map(self.__getitem__, tokens))


@dataclass
class ToxicityModel:
    characters: np.ndarray
    features: dict[int, int]
    weights: np.ndarray
    bias: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000,
                 least_z: float = 4.0, toxic_weight: float = 2.0, steps: int = 200) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The character model counts all of ``docs``.  The regression is fitted on at
    most ``most_rows`` labelled documents, chosen by a hash of their id, with
    the features that toxic ones hold more often than chance explains
    (``least_z`` standard deviations).  Toxic rows weigh ``toxic_weight`` times
    as much, being rare.  Null labels and ids are left out.  Without toxic rows,
    every document scores low.
    """
    characters = character_model(docs)
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    shared = sent(characters)

    def features(texts: pa.Array) -> pa.Array:
        tokens = TokenFeatures(shared.value)
        return pa.array([sorted(tokens.of(t)) for t in texts.to_pylist()], pa.list_(pa.int32()))

    found = F.arrow_udf(features, "array<int>")
    # At most ``most_rows`` rows of labels.
    rows = (docs.select(quoted("doc_id").alias("doc_id"),
                        F.coalesce(quoted("text"), F.lit("")).cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("toxic", found("text").alias("features"))
            .toArrow())
    lists = rows["features"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    return _fitted(characters, rows["toxic"].to_numpy() > 0, np.repeat(np.arange(len(lengths)), lengths),
                   lists.flatten().to_numpy(), least_z, toxic_weight, steps)


def _fitted(characters: np.ndarray, toxic: np.ndarray, row: np.ndarray, feature: np.ndarray,
            least_z: float, toxic_weight: float, steps: int) -> ToxicityModel:
    rows, n_toxic = len(toxic), int(toxic.sum())
    share = (n_toxic + 0.5) / (rows + 1)
    held = np.bincount(feature, minlength=FEATURES)
    bad = np.bincount(feature[toxic[row]], minlength=FEATURES)
    z = (bad - held * share) / np.sqrt(held * share * (1 - share) + 1e-9)
    kept = np.flatnonzero((bad >= 2) & (z >= least_z))
    index = np.full(FEATURES, -1)
    index[kept] = np.arange(len(kept))
    row, feature = row[index[feature] >= 0], index[feature[index[feature] >= 0]]
    weights, bias = np.zeros(len(kept)), log(share / (1 - share))
    pace, bias_pace = np.full(len(kept), 1e-8), 1e-8
    for _ in range(steps if n_toxic else 0):
        error = 1 / (1 + np.exp(-np.bincount(row, weights[feature], rows) - bias)) - toxic
        error *= np.where(toxic, toxic_weight, 1.0)
        slope = np.bincount(feature, error[row], len(kept)) / rows + 1e-4 * weights
        pace += slope ** 2
        weights = np.maximum(weights - 0.3 * slope / np.sqrt(pace), 0)
        bias_pace += error.mean() ** 2
        bias -= 0.3 * error.mean() / bias_pace ** 0.5
    return ToxicityModel(characters, {int(f): i for i, f in enumerate(kept)}, weights, float(bias))


_SCORERS: dict[int, tuple[TokenFeatures, np.ndarray, float]] = {}


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The probability that ``text`` is toxic; a null text counts as empty."""
    shared = sent(model)

    def score(texts: pa.Array) -> pa.Array:
        key = id(shared.value)
        if key not in _SCORERS:
            _SCORERS.clear()
            m = shared.value
            _SCORERS[key] = TokenFeatures(m.characters, m.features), m.weights, m.bias
        features, weights, bias = _SCORERS[key]
        sums = [float(weights[list(features.of(t))].sum()) for t in texts.to_pylist()]
        return pa.array(1 / (1 + np.exp(-np.array(sums) - bias)), pa.float64())

    return F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")).cast("binary"))
