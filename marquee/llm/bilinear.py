"""Score texts with a log-bilinear language model.

The model predicts a vector for the next word from the vectors of the two words
before it.  It compares this with the vectors of word classes, and then with those
of the symbols in the class, so that exact normalisers stay small.

Its size is fixed, whatever the corpus holds.  The most frequent words are symbols of
their own.  All others form one class, the tail, whose symbols are codes: each word
has one by its hash, so it takes part as context and as target.  The table of all
words' counts, which grows with the corpus and stays in Spark, gives a word's share
within its code.  An absolute discount leaves a part of the tail for unseen words.

Training is noise-contrastive: each task runs over its documents and learns to
tell real classes and symbols from ones drawn by frequency.  The tasks' models are
then averaged, each vector weighted by its uses.  All training documents take part.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.rows import in_slices, packed, quoted, sent, unpacked
from marquee.session import materialize

#: Words that are symbols of their own at most, and how often each comes at least.
NAMED, NAMED_COUNT = 16_384, 10
#: Symbols: the text's end, then the codes of the tail, then the named words.
END, CODES = 0, 256
WIDTH = 32
#: The most frequent words, whose counts every task has; other words are looked up by a join.
COMMON = 250_000
#: Words in a training step, noise classes in it, noise words in each of its classes, and the weight of either
#: noise per real one.
BATCH, NOISE, OTHERS, NOISE_RATE = 4096, 32, 8, 8.0
#: Words that are scored together, and vectors that are averaged together.
SCORED, BLOCK = 65536, 4096
PACE = 0.05
COUNTED_WORDS = 500_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; tasks add up their own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(text.lower().split())
            if len(counts) > COUNTED_WORDS:
                yield as_rows(counts)
                counts.clear()
        yield as_rows(counts)

    def as_rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(list(counts), pa.binary()),
                                "n": pa.array(list(counts.values()), pa.int64())})

    sent(None)
    return (docs.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Bilinear:
    """``words`` (K x d) as context, ``turns`` (2 x d x d) by distance, and the
    vectors that are compared, with a bias in the last place: ``heads`` of classes
    (C x d+1) and ``targets`` of words (K x d+1).  Class c holds the words from
    ``starts[c]`` up to ``starts[c + 1]``."""

    words: np.ndarray
    turns: np.ndarray
    heads: np.ndarray
    targets: np.ndarray
    starts: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, seed: int = 3, classes: int = 1, codes: int = 0) -> Bilinear:
        """Small random vectors, and biases that give every word its share.
        Classes are neighbours with about equal shares together.  With ``codes``, the
        end and that many symbols after it are two classes of their own."""
        draw, k = np.random.default_rng(seed).normal, len(shares)
        place = np.floor((np.cumsum(shares) - shares) / shares.sum() * classes)
        if codes:
            place[:codes + 1] = -1
            place[END] = -2
        starts = np.append(np.flatnonzero(np.append(True, place[1:] != place[:-1])), k)
        sums = np.add.reduceat(shares, starts[:-1])
        inner = shares / np.repeat(sums, np.diff(starts))
        parts = [draw(0, 0.1, (k, WIDTH)), np.stack([np.eye(WIDTH), np.eye(WIDTH)]) * 0.5,
                 np.column_stack([draw(0, 0.1, (len(sums), WIDTH)), np.log(sums)]),
                 np.column_stack([draw(0, 0.1, (k, WIDTH)), np.log(inner)])]
        if codes:
            # Codes start alike and learn how they differ.
            parts[0][1:codes + 1], parts[3][1:codes + 1, :-1] = parts[0][1], 0
        return cls(*[part.astype(np.float32) for part in parts], starts)

    def parts(self) -> list[np.ndarray]:
        """The parameters as tables of vectors, which share the model's memory."""
        return [self.words, self.turns.reshape(-1, WIDTH), self.heads, self.targets]

    def copy(self) -> Bilinear:
        return Bilinear(self.words.copy(), self.turns.copy(), self.heads.copy(), self.targets.copy(), self.starts)

    @cached_property
    def class_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.heads)), np.diff(self.starts))

    @property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For a small model of one class: scores of each word by the word before
        it and by the one before that, and the logarithm of the normaliser for
        each such pair."""
        near, far = [self.words @ turn @ self.targets[:, :-1].T for turn in self.turns]
        near = near + self.targets[:, -1]
        top_near, top_far = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
        total = np.log(np.exp(near - top_near) @ np.exp(far - top_far).T)
        return near, far, total + top_near + top_far.T

    @cached_property
    def turned(self) -> np.ndarray:
        """What each word adds to the prediction, by distance, once the model is trained."""
        return self.words @ self.turns

    def predicted(self, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        """The vector that each pair of words lets expect, and 1 for the bias."""
        out = np.ones((len(one), WIDTH + 1), self.words.dtype)
        near, far = self.turned
        np.add(near.take(one, axis=0), far.take(two, axis=0), out=out[:, :-1])
        return out

    def logs(self, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithms of two probabilities after the two words before: that of
        each word's class, and the word's own within the class."""
        kind = self.class_of[word]
        order = np.argsort(kind.astype(np.uint16), kind="stable")
        predicted, word, kind = self.predicted(two[order], one[order]), word[order], kind[order]
        found = np.zeros((2, len(word)))
        for first in range(0, len(word), BATCH):
            part = slice(first, first + BATCH)
            found[0, part] = log_shares(predicted[part], self.heads, kind[part])
        ends = np.searchsorted(kind, np.arange(len(self.heads) + 1))
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.starts) > 1)):
            own = self.targets[self.starts[c]:self.starts[c + 1]]
            for first in range(ends[c], ends[c + 1], BATCH):
                part = slice(first, min(first + BATCH, ends[c + 1]))
                found[1, part] = log_shares(predicted[part], own, word[part] - self.starts[c])
        out = np.empty_like(found)
        out[:, order] = found
        return out[0], out[1]

    def log10(self, texts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, whose symbols end with END, what ``logs`` gives for its
        symbols, to base 10."""
        if not texts:
            return []
        word = np.concatenate(texts)
        firsts = np.cumsum([0] + [len(t) for t in texts[:-1]])
        one, two = np.append(END, word[:-1]), np.concatenate([[END, END], word[:-2]])[:len(word)]
        # Another text's END stands before a text's first symbol; a second one is set.
        two[firsts] = END
        logs = np.concatenate([self.logs(two[i:i + SCORED], one[i:i + SCORED], word[i:i + SCORED])
                               for i in range(0, len(word), SCORED)], axis=1) / np.log(10)
        return list(zip(np.split(logs[0], firsts[1:]), np.split(logs[1], firsts[1:])))


def log_shares(predicted: np.ndarray, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithms of the softmax over ``vectors`` at the ``chosen`` ones."""
    scores = predicted @ vectors.T
    own = scores[np.arange(len(chosen)), chosen]
    # Scores are mostly near zero; only large ones need each row's maximum taken off first.
    if max(scores.max(), -scores.min()) > 60:
        most = scores.max(axis=1, keepdims=True)
        scores -= most
        own = own - most[:, 0]
    return own - np.log(np.exp(scores, out=scores) @ np.ones(len(vectors), scores.dtype))


class Trainer:
    """Noise-contrastive steps with a pace for each parameter, which run in the
    precision of the model.  ``uses`` counts how often each vector has learnt."""

    def __init__(self, model: Bilinear, shares: np.ndarray, seed: int) -> None:
        self.model = model
        self.random = np.random.default_rng(seed)
        self.seen = [np.full_like(p, 1e-3) for p in model.parts()]
        self.uses = [np.zeros(len(p)) for p in model.parts()]
        sums = np.add.reduceat(shares, model.starts[:-1])
        self.steps, self.below = np.cumsum(sums), np.append(0, np.cumsum(shares))
        self.class_noise = np.log(NOISE_RATE * sums / sums.sum()).astype(model.words.dtype)
        self.word_noise = np.log(NOISE_RATE * shares / sums[model.class_of]).astype(model.words.dtype)

    def step(self, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> None:
        """Learn from words and the two before each."""
        m, n = self.model, len(word)
        # Classes are neighbours, so the words of a class stand together; they share their noise.
        order = np.argsort(word.astype(np.uint16), kind="stable")
        two, one, word = two[order], one[order], word[order]
        near, far, kind = m.words.take(one, axis=0), m.words.take(two, axis=0), m.class_of[word]
        predicted = np.ones((n, WIDTH + 1), m.words.dtype)
        predicted[:, :-1] = near @ m.turns[0] + far @ m.turns[1]
        pull = np.zeros_like(predicted)
        starts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
        sizes = np.diff(np.append(starts, n))
        # How far each word's prediction moves the vectors of its class's noise, and that of its class.
        moves = np.zeros((n, OTHERS + 1), predicted.dtype)
        learnt = []
        if len(m.heads) > 1:
            noise = np.minimum(np.searchsorted(self.steps, self.random.random(NOISE) * self.steps[-1]), len(m.heads) - 1)
            own = m.heads.take(kind, axis=0)
            moves[:, -1] = 1 - chance(np.einsum("ij,ij->i", predicted, own) - self.class_noise[kind])
            down = NOISE_RATE / NOISE * chance(predicted @ m.heads[noise].T - self.class_noise[noise])
            own *= moves[:, -1:]
            pull += own
            pull -= down @ m.heads[noise]
            class_noise = noise, -(down.T @ predicted)
        first, last = m.starts[kind[starts]][:, None], m.starts[kind[starts] + 1][:, None]
        drawn = self.below[first] + self.random.random((len(starts), OTHERS)) * (self.below[last] - self.below[first])
        noise = np.clip(np.searchsorted(self.below, drawn, "right") - 1, first, last - 1)
        own = m.targets.take(word, axis=0)
        up = 1 - chance(np.einsum("ij,ij->i", predicted, own) - self.word_noise[word])
        own *= up[:, None]
        vectors, scores = m.targets[noise], np.empty((n, OTHERS), predicted.dtype)
        groups = [slice(*ends) for ends in zip(starts.tolist(), [*starts[1:].tolist(), n])]
        for group, others in zip(groups, vectors):
            np.matmul(predicted[group], others.T, out=scores[group])
        scores -= np.repeat(self.word_noise[noise], sizes, axis=0)
        down = NOISE_RATE / OTHERS * chance(scores)
        moves[:, :-1] = -down
        push = np.empty((len(starts), OTHERS + 1, WIDTH + 1), predicted.dtype)
        for group, others, away in zip(groups, vectors, push):
            own[group] -= down[group] @ others
            np.matmul(moves[group].T, predicted[group], out=away)
        pull += own
        if len(m.heads) > 1:
            learnt.append((2, [(kind[starts], push[:, -1], sizes), (*class_noise, 1)]))
        learnt.append((3, [(word, up[:, None] * predicted, 1), (noise.ravel(), push[:, :-1].reshape(-1, WIDTH + 1), 1)]))
        pull = np.ascontiguousarray(pull[:, :-1])
        turns = np.concatenate([near.T @ pull, far.T @ pull])
        learnt += [(0, [(one, pull @ m.turns[0].T, 1), (two, pull @ m.turns[1].T, 1)]),
                   (1, [(np.arange(len(turns)), turns, 1)])]
        for part, sums in learnt:
            self.learn(part, sums, n)

    def learn(self, part: int, sums: list[tuple[np.ndarray, np.ndarray, np.ndarray | int]], n: int) -> None:
        """Move vectors by the sums of their rows over ``n`` words.  Each of ``sums`` names
        vectors, and has a row for each and how many uses that row stands for."""
        times = np.concatenate([np.broadcast_to(t, len(at)) for at, _, t in sums])
        index = np.concatenate([at for at, *_ in sums])
        # Symbols fit in 16 bits, which sort fastest.
        order = np.argsort(index.astype(np.uint16), kind="stable")
        index = index[order]
        starts = np.flatnonzero(np.append(True, index[1:] != index[:-1]))
        at = index[starts]
        slope = np.add.reduceat(np.concatenate([rows for _, rows, _ in sums]).take(order, axis=0), starts) / np.float32(n)
        self.uses[part][at] += np.add.reduceat(times[order], starts)
        seen = self.seen[part][at] + slope ** 2
        self.seen[part][at] = seen
        self.model.parts()[part][at] += PACE * slope / np.sqrt(seen)


def chance(score: np.ndarray) -> np.ndarray:
    out = np.minimum(-score, 50)
    np.exp(out, out=out)
    out += 1
    return np.divide(1, out, out=out)


def code_of(word: bytes) -> int:
    """The tail's symbol for a word."""
    return 1 + crc32(word) % CODES


class Vocabulary(dict):
    """The rank of common words by frequency, -1 for others.  The first ``named``
    are symbols of their own."""

    def __init__(self, common: list[bytes], named: int) -> None:
        super().__init__(zip(common, range(len(common))))
        self.symbols = np.array([*range(1 + CODES, 1 + CODES + named), *map(code_of, common[named:]), END], np.int32)

    def read(self, text: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """A text's words, their ranks, and their symbols with the end of the text."""
        words = text.lower().split()
        ranks = np.fromiter(map(self.get, words, repeat(-1)), np.int64, len(words))
        symbols = self.symbols[np.append(ranks, -1)]
        others = np.flatnonzero(ranks < 0)
        symbols[others] = [code_of(words[i]) for i in others]
        return words, ranks, symbols


@dataclass
class LanguageModel:
    """A fitted model: ``counts`` (``word, n``) are stored, the rest is bounded.

    ``seen`` holds, for each code, the discounted count of its words together, and
    ``unseen`` is the share of the tail that unseen words have.
    """

    counts: DataFrame
    common: list[bytes]
    common_counts: np.ndarray
    named: int
    texts: int
    tokens: int
    types: int
    discount: float
    seen: np.ndarray
    unseen: float
    net: Bilinear


def fit(docs: DataFrame, rounds: int = 2) -> LanguageModel:
    """Learn from all texts of ``docs``.  Each round takes its part of the
    documents and starts from the average of the round before."""
    texts = docs.select(F.coalesce(quoted("text"), F.lit("")).cast("binary").alias("text"))
    counts = materialize(word_counts(texts), "word-counts")
    n_texts = texts.count()
    by_code = counts.groupBy((F.crc32("word") % CODES).alias("code")).agg(
        F.sum("n"), F.count(F.lit(1)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).collect()
    totals = np.zeros((CODES, 4), np.int64)
    for code, *sums in by_code:
        totals[code] = sums
    words, types, once, twice = map(int, totals.sum(axis=0))
    discount = once / (once + 2 * twice) if once and twice else 0.5
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    common, common_counts = top["word"].to_pylist(), top["n"].to_numpy()
    named = min(NAMED, int((common_counts >= NAMED_COUNT).sum()))
    tail = totals[:, :2].copy()
    np.subtract.at(tail, [code_of(word) - 1 for word in common[:named]],
                   np.column_stack([common_counts[:named], np.ones(named, np.int64)]))
    tail_words, tail_types = map(int, tail.sum(axis=0))
    share = np.concatenate([[n_texts], tail[:, 0], common_counts[:named]]) + 0.5
    share /= share.sum()
    net = Bilinear.start(share, classes=int(np.ceil(np.sqrt(named + 1))), codes=CODES)
    for part in range(rounds):
        mine = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == part)
        net = _trained(mine, net, share, common[:named])
    return LanguageModel(counts, common, common_counts, named, n_texts, words + n_texts, types + (n_texts > 0),
                         discount, tail[:, 0] - discount * tail[:, 1],
                         discount * tail_types / tail_words if tail_words else 1.0, net)


def _trained(texts: DataFrame, net: Bilinear, shares: np.ndarray, named: list[bytes]) -> Bilinear:
    start = sent((net, shares, named))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, shares, named = start.value
        own = net.copy()
        trainer = Trainer(own, shares, seed=5)
        vocabulary = Vocabulary(named, len(named))
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                symbols = np.concatenate([[END, END], vocabulary.read(text)[2]])
                waiting.append(np.stack([symbols[:-2], symbols[1:-1], symbols[2:]]))
                size += len(symbols) - 2
                if size >= BATCH:
                    ready = np.concatenate(waiting, axis=1)
                    for first in range(0, size, BATCH):
                        trainer.step(*ready[:, first:first + BATCH])
                    waiting, size = [], 0
        if size:
            trainer.step(*np.concatenate(waiting, axis=1))
        # Changes are small, so half precision holds them.
        for part, (old, new, uses) in enumerate(zip(net.parts(), own.parts(), trainer.uses)):
            used = np.flatnonzero(uses)
            blocks = np.split(used, np.flatnonzero(np.diff(used // BLOCK)) + 1) if len(used) else []
            for at in blocks:
                yield pa.record_batch({
                    "part": [part], "block": [int(at[0]) // BLOCK], "at": [(at % BLOCK).astype(np.int32).tobytes()],
                    "uses": [uses[at].astype(np.float32).tobytes()],
                    "change": [(new[at] - old[at]).astype(np.float16).tobytes()]})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                at, uses = np.frombuffer(row["at"], np.int32), np.frombuffer(row["uses"], np.float32)[:, None]
                change = np.frombuffer(row["change"], np.float16).reshape(len(at), -1).astype(np.float32)
                total, weight = sums.setdefault((row["part"], row["block"]), (
                    np.zeros((BLOCK, change.shape[1]), np.float32), np.zeros((BLOCK, 1), np.float32)))
                total[at] += uses * change
                weight[at] += uses
        for (part, block), (total, weight) in sums.items():
            yield pa.record_batch({"part": [part], "block": [block],
                                   "change": [(total / np.maximum(weight, 1)).tobytes()]})

    learnt = (texts.mapInArrow(train, "part bigint, block bigint, at binary, uses binary, change binary")
              .repartition("part", "block").mapInArrow(average, "part bigint, block bigint, change binary").toArrow())
    # Every executor holds the sent model on disk until it is given up.
    start.destroy()
    net = net.copy()
    for part, block, change in zip(*[learnt[c] for c in ("part", "block", "change")]):
        values = net.parts()[part.as_py()][block.as_py() * BLOCK:][:BLOCK]
        values += np.frombuffer(change.as_py(), np.float32).reshape(BLOCK, -1)[:len(values)]
    return net


_LOADED: dict[str, tuple] = {}


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (slim columns beside ``text``, which is left out) with

    * ``n_tokens``: words and the end of the text,
    * ``n_known``: those that the training texts hold,
    * ``unigram``: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over them,
    * ``score``: the model's log10 probability of the text.

    All unseen words count as one word more that the vocabulary has.  A null text
    counts as empty and consists of its end.  Columns of ``docs`` with these names are
    replaced.
    """
    total = log10(model.tokens + 0.5 * (model.types + 1))
    # What the tail's seen words have together, and each code's part of it per count.
    per_count = log10(max(1 - model.unseen, 1e-9)) - np.log10(np.maximum(model.seen, 1e-9))
    key = uuid.uuid4().hex
    shared = sent((model.common, model.common_counts, model.named, model.discount, per_count, model.net,
                   log10(model.texts + 0.5)))
    kind = pa.struct({"n_tokens": pa.int64(), "n_common": pa.int64(), "plain": pa.float64(), "net": pa.float64(),
                      "others": pa.list_(pa.struct({"word": pa.binary(), "times": pa.int64(), "code": pa.float64()}))})

    def scored(texts: pa.Array) -> pa.Array:
        if key not in _LOADED:
            common, counts, named, discount, per_count, net, end = shared.value
            vocabulary = Vocabulary(common, named)
            within = np.log10(counts - discount)
            within[named:] += per_count[vocabulary.symbols[named:-1] - 1]
            within[:named] = 0
            _LOADED.clear()
            _LOADED[key] = vocabulary, np.log10(counts + 0.5), within, per_count, net, end
        vocabulary, plain, within, per_count, net, end = _LOADED[key]
        read = [vocabulary.read(text) for text in texts.to_pylist()]
        rows = []
        for (words, ranks, symbols), (classes, inner) in zip(read, net.log10([symbols for *_, symbols in read])):
            known, uncommon = ranks[ranks >= 0], np.flatnonzero(ranks < 0)
            others: defaultdict[bytes, list] = defaultdict(lambda: [0, 0.0])
            for i, value in zip(uncommon, inner[uncommon] + per_count[symbols[uncommon] - 1]):
                entry = others[words[i]]
                entry[0] += 1
                entry[1] += value
            rows.append({"n_tokens": len(symbols), "n_common": len(known) + 1, "plain": float(plain[known].sum()) + end,
                         "net": float(classes.sum() + inner.sum() - inner[uncommon].sum() + within[known].sum()),
                         "others": [{"word": w, "times": n, "code": code} for w, (n, code) in others.items()]})
        return pa.array(rows, kind)

    measure = F.arrow_udf(in_slices(scored), "n_tokens bigint, n_common bigint, plain double, net double, "
                                  "others array<struct<word:binary,times:bigint,code:double>>")
    slim = docs.select(*[quoted(c) for c in docs.columns if c != "text"])
    rows = materialize(docs.select(packed(slim).alias("doc"), F.monotonically_increasing_id().alias("scored_row"),
                                   measure(F.coalesce(quoted("text"), F.lit("")).cast("binary")).alias("scored")),
                       "scored")
    seen = F.col("n").isNotNull()
    others = (rows.select("scored_row", F.inline("scored.others")).join(model.counts, "word", "left")
              .groupBy("scored_row").agg(
                  F.sum(F.when(seen, F.col("times")).otherwise(0)).alias("found"),
                  F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("plain"),
                  F.sum(F.when(seen, F.col("code") + F.col("times") * F.log10(F.col("n") - model.discount))
                        .otherwise(F.col("times") * log10(max(model.unseen, 1e-9)))).alias("within")))
    or_none = lambda name: F.coalesce(F.col(name), F.lit(0))
    s = lambda name: F.col("scored." + name)
    return (rows.join(others, "scored_row", "left")
            .select("doc", s("n_tokens").alias("n_tokens"), (s("n_common") + or_none("found")).alias("n_known"),
                    (s("plain") + or_none("plain") - s("n_tokens") * total).alias("unigram"),
                    (s("net") + or_none("within")).alias("score"))
            .select(*unpacked(slim, "doc", ["n_tokens", "n_known", "unigram", "score"])))
