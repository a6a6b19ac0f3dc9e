"""Phrase mining against plain Python, which counts phrases as tuples of words."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import phrases
from marquee.llm.queries import phrase_scores


def plain_collocations(rows, min_count, top):
    """The best phrases of two and three words of ``(lang, text)`` rows."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        n = sum(f for phrase, f in found.items() if len(phrase) == 1)
        frequent = {p: f for p, f in found.items() if len(p) > 1 and f >= min_count}
        ranked = []
        for phrase, a in frequent.items():
            around = [f for p, f in frequent.items() if len(p) > len(phrase) and phrase in (p[:2], p[1:])]
            if any(100 * f >= 50 * a for f in around):
                continue
            score, k = min((10 ** 6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k)
                           for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


# Texts made up for the test: odd blanks, marks at the ends, capitals outside A-Z, a null.
ODD = [("en", "New York is big. New York is  far!New\tYork, new york"), ("en", None), (None, "a b a b a b"),
       ("en", ""), ("en", " . , "), ("de", "Über alle Über alle über Alle"), ("", "x y x y\nx y"),
       ("en", "new york is" + " new york is" * 3)]


def test_collocations_match_plain_counts(spark):
    docs = spark.createDataFrame([(*row, 1) for row in ODD * 2], "lang string, text string, f int")
    found = phrases.collocations(docs, min_count=3, top=5)
    assert set(map(tuple, found.collect())) == plain_collocations(ODD * 2, 3, 5)


def test_no_documents(spark):
    assert not phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect()


def test_whole_tables(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text").collect()
    assert set(map(tuple, phrase_scores(spark, data_dir).collect())) == plain_collocations(rows, 10, 2000)


def test_slices_find_the_same_phrases(monkeypatch):
    """However short the slices, each phrase is found once, also where one ends."""
    texts = pa.record_batch({"lang": ["en"] * 3, "text": [b"a b c d. e f", b"g h  i\tj k l m", b"Ab ab"]})
    found = []
    for size in (1, 5, 2_000_000):
        monkeypatch.setattr(phrases, "SLICE", size)
        found.append(Counter(value for _, part in phrases.slices(iter([texts]), 2)
                             for value in part.phrases(3)[1].tolist()))
    assert found[0] == found[1] == found[2] and sum(found[0].values()) == 7


@settings(max_examples=50, deadline=None)
@given(st.text("ab .\t\nÄ", max_size=60), st.integers(1, 3))
def test_equal_runs_share_a_fingerprint(text, size):
    part = phrases.Slice(text.encode(), len(text.encode()), "en")
    words = part.text.translate(phrases.TO_BLANK).split()
    first, found = part.phrases(size)
    names = {}
    for at, fingerprint in zip(first.tolist(), found.tolist()):
        assert names.setdefault(fingerprint, words[at:at + size]) == words[at:at + size]
    assert len(names) == len({tuple(words[i:i + size]) for i in first.tolist()})


def test_phrases_that_share_a_fingerprint_are_told_apart(spark, monkeypatch):
    """With fingerprints of a single value, only the texts can tell phrases apart."""
    monkeypatch.setattr(phrases, "frequent_filter", lambda frequent: phrases.Filter(
        phrases.np.full(1024, 2 ** 64 - 1, phrases.np.uint64)))
    docs = spark.createDataFrame(ODD * 2, "lang string, text string")
    found = phrases.collocations(docs, min_count=3, top=5)
    assert set(map(tuple, found.collect())) == plain_collocations(ODD * 2, 3, 5)


def test_a_task_hands_on_each_phrase_once():
    """However many slices hold it."""
    counts = pa.table({"lang": ["en", "en"], "phrase": ["a b", "b"], "f": [1, 2]})
    found = [row for batch in phrases.added_up(iter([counts] * 3)) for row in batch.to_pylist()]
    assert sorted(map(str, found)) == [str({"lang": "en", "phrase": p, "f": n}) for p, n in (("a b", 3), ("b", 6))]
