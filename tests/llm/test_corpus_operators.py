"""The corpus operators against plain statements of what they promise.

All texts, slurs included, are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import (bilinear, draws, exact_copies, licences, line_rules, line_runs, mixing,
                         near_copies, packing, sharding, toxicity)

WORDS = "river stone cloud paper green quick seven lamp horse under table music glass north".split()
#: Columns that operators add or use themselves, to test that they can be there.
CLASHES = ["copy", "shard", "slot", "part", "row", "kept", "n_lines", "lines", "rate", "key"]


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, nulls, empty and blank texts, a repeated row, a long
    text and a row without an id."""
    texts = {i: prose(i) for i in range(20)}
    shared = "this very line stands in many documents"
    out = [(i, f"{t}\n{shared}" if i < 6 else t, "a" if i < 14 else "b") for i, t in texts.items()]
    out += [(20, texts[9], "a"), (21, texts[9].replace(" ", "  "), None), (22, None, "a"), (23, "", "b"),
            (24, " \n\t", "b"), (25, texts[8] + " more", "a"), (26, prose(99, 9000), "b"), (7, texts[7], "a"),
            (None, texts[11], "a")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    df.select("*", *[F.lit("own").alias(c) for c in CLASHES]).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


OPERATORS = {
    "mix": mixing.mix_sources,
    "shard": lambda d: sharding.shard_documents(d, 4),
    "licences": licences.scan_licences,
    "exact": exact_copies.exact_copies,
    "pack": lambda d: packing.pack(packing.token_pieces(d, packing.tokenizer_path("word_bpe_49k.json"))),
    "rules": line_rules.clean_lines,
    "lines": line_runs.drop_repeated_lines,
    "near": near_copies.near_copies,
    "model": lambda d: bilinear.score(d, bilinear.fit(d)),
    "toxic": lambda d: d.withColumn("score", toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(
        d, d.select("doc_id", F.lit(0).alias("toxic"))))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", [n for n in OPERATORS if n not in ("mix", "pack")])
def test_every_row_gets_a_result(docs, rows, name):
    found = Counter(r.doc_id for r in OPERATORS[name](docs).collect())
    assert found == Counter(r[0] for r in rows)


def test_draws_have_their_moments(spark):
    u = draws.uniform(F.col("id"))
    row = spark.range(50000).select(
        draws.poisson(u, F.lit(2.5)).alias("p"),
        draws.hypergeometric(u, F.lit(1000), F.lit(300), F.lit(100)).alias("h")).agg(
        F.avg("p"), F.var_samp("p"), F.avg("h"), F.var_samp("h")).first()
    assert row[:] == pytest.approx([2.5, 2.5, 30, 18.92], rel=0.03)


def test_mix_meets_weights(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"),
                                    F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"))
    n = Counter(r.source for r in mixing.mix_sources(docs, {"a": 1, "b": 3}).collect())
    assert n["a"] == pytest.approx(1000, rel=0.15) and n["b"] == pytest.approx(3000, rel=0.1)
    assert mixing.mix_sources(docs, {"a": 1}).where("source = 'b'").count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    placed = defaultdict(list)
    for r in sharding.shard_documents(docs, 7, rows_per_partition=50).collect():
        placed[r.shard].append((r.slot, r.doc_id))
    assert sorted(map(len, placed.values())) == [143] * 5 + [144] * 2
    for rows in placed.values():
        assert sorted(s for s, _ in rows) == list(range(len(rows)))
        assert abs(sum(d for _, d in rows) / len(rows) - 501) < 110


def test_exact_copies_of_many_blocks(docs, rows):
    """Small blocks, so that names are paired over many levels."""
    normal = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[normal(text)].append(i)
    found = exact_copies.exact_copies(docs, [exact_copies.normalised(F.col("text")).alias("t")], 16).collect()
    assert Counter((r.t, r.group_size, r.keep_id) for r in found) == Counter(
        {(t, len(g), min(i for i in g if i is not None)): len(g) for t, g in groups.items()})
    assert sum(r.kept for r in found) == len(groups)


def test_repeated_lines_stay_in_the_last_document(docs):
    found = {r.doc_id: r for r in line_runs.drop_repeated_lines(docs, fanout=2).collect()}
    assert [found[i].n_dropped for i in range(7)] == [1] * 5 + [0, 0]
    assert found[0].text == prose(0) and found[22].text is None and found[23].n_lines == 1


def test_line_rules_remove_menus_and_keep_prose(spark):
    menu = "Home | News | Sport | About |"
    docs = spark.createDataFrame([(1, f"{menu}\n{prose(1)}"), (2, f"{menu}\n{menu}\n{menu}\nok"), (3, None)],
                                 "doc_id int, text string")
    one, two, three = line_rules.clean_lines(docs).orderBy("doc_id").collect()
    assert one.kept and one.text == prose(1) and not two.kept and not three.kept and three.text is None


@pytest.mark.parametrize("marks", ["!!", "??", "!?", "?!"])
def test_line_rules_count_all_double_marks(spark, marks):
    line = f"what{marks} no{marks} way{marks} really{marks} wow{marks}"
    assert not line_rules.clean_lines(spark.createDataFrame([(line,)], "text string")).first().kept


def test_line_rules_judge_repetition_at_any_length(spark):
    """Long lines whose words are as uneven as in prose, and lines that repeat."""
    pick = random.Random(6)
    drawn = pick.choices([f"word{i}" for i in range(5000)], [1 / i for i in range(1, 5001)], k=30000)
    lines = {"long": drawn, "passage": drawn[:2500] * 10, "few words": pick.choices(WORDS, k=30000),
             "short": WORDS[:3] * 10}
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in lines.items()], "doc_id string, text string")
    assert {r.doc_id for r in line_rules.clean_lines(docs).where("kept").collect()} == {"long"}


@pytest.mark.parametrize("text", ["a b c a b c d", "x x x x x", "a b", "", "a b c d a b c\na b c", None])
def test_repeated_window_words(spark, text):
    row = line_rules.text_counts(spark.createDataFrame([(text,)], "text string")).first()
    w = (text or "").split()
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(i, i + 3)}
    assert (row.n_words, row.n_repeat_words) == (len(w), len(covered))


def test_licence_rules_follow_the_order_of_sentences(spark):
    bsd = [s[0].upper() + s[1:] + "." for s in licences.SENTENCES if s.startswith(("redistrib", "neither"))]
    texts = ["Intro.\nReleased under the MIT License.", "\n\n".join(bsd), "\n\n".join(bsd[:3]),
             "\n\n".join(reversed(bsd)), "Licensed under the Apache License, Version 2.0.", "Nothing here."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.licences for r in licences.scan_licences(df).orderBy("doc_id").collect()] == [
        ["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], [], ["Apache-2.0"], []]


#: Notices and licence texts as files carry them.
NOTICES = {
    "SPDX-License-Identifier: MIT": ["MIT"],
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR Apache-2.0) */\nint x;":
        ["GPL-2.0-or-later", "Apache-2.0"],
    "This project is licensed under the MIT License - see the LICENSE file.": ["MIT"],
    """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""": ["GPL-3.0-or-later"],
    """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""": ["LGPL-2.1-or-later"],
    """                    GNU AFFERO GENERAL PUBLIC LICENSE
                       Version 3, 19 November 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>""": ["AGPL-3.0-only"],
    """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.""": ["MPL-2.0"],
    """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""": ["ISC"],
    """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
   * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.""": ["BSD-3-Clause"],
    "He worked under MIT professors, with permission.": [],
}


def test_licences_of_real_notices(spark):
    df = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id int, text string")
    found = [r.licences for r in licences.scan_licences(df).orderBy("doc_id").collect()]
    assert found == list(NOTICES.values())


@pytest.mark.parametrize("seed", range(4))
def test_plan_fills_sequences_without_gaps(seed):
    pick = np.random.default_rng(seed)
    counts = Counter(np.minimum(64, pick.lognormal(2.5, 1, 40 * 5 ** seed).astype(int) + 1).tolist())
    plan, held = packing.Plan(counts, 64), defaultdict(list)
    for length, slots in plan.slots.items():
        assert sum(times for _, times, _, _ in slots) == counts[length]
        for _, times, sequence, offset in slots:
            for i in range(times):
                held[sequence + i].append((offset, length))
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *itertools.accumulate(n for _, n in pieces)][:-1]
        assert sum(n for _, n in pieces) <= 64
    assert len(held) <= 1 + 1.03 * sum(n * k for n, k in counts.items()) / 64


def test_pieces_hold_the_tokenizers_ids(docs, rows):
    from tokenizers import Tokenizer
    path = packing.tokenizer_path("word_bpe_49k.json")
    encode = Tokenizer.from_file(path).encode
    found = defaultdict(list)
    for r in packing.token_pieces(docs, path, window=500).orderBy("piece").collect():
        if r.doc_id not in (7, None):
            found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text, _ in rows:
        if i not in (7, None):
            assert found[i] == encode(text or "", add_special_tokens=False).ids + [1]


def test_word_ids_of_odd_characters():
    """Made-up words of marks, digits, scripts and special tokens."""
    from tokenizers import Tokenizer
    with open(packing.tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    encode, words, pick = Tokenizer.from_str(tokenizer).encode, packing.WordIds(tokenizer), random.Random(8)
    words.LIMIT = 500
    parts = [*"aAzÉéΣσİß１²½'’.,-_!<|>0129中한ب🙂 \n\t\u3000\u0301\x85\x1c", "'s", "'ll", "ing", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randrange(15)))
        assert np.frombuffer(words.of(text.encode()), "<u4").tolist() == encode(text, add_special_tokens=False).ids


def test_near_copies_in_a_large_group(spark, tmp_path):
    """More near copies than one block holds, many of them with few links."""
    pick, base = random.Random(4), prose(5, 120).split()
    texts = []
    for _ in range(600):
        words = list(base)
        for _ in range(pick.choice([2, 4, 6])):
            words[pick.randrange(120)] = str(pick.random())
        texts.append(words)
    sets = [set(zip(*[w[i:] for i in range(4)])) for w in texts]
    root = list(range(600))
    for i, j in itertools.combinations(range(600), 2):
        common = len(sets[i] & sets[j])
        if root[i] != root[j] and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string"
                          ).write.parquet(str(tmp_path / "d"))
    found = near_copies.near_copies(spark.read.parquet(str(tmp_path / "d")), 4).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))


def test_context_vectors_are_multiplied_once_for_each_word():
    model = bilinear.Bilinear.start(np.arange(1.0, 41.0))
    one, two = np.array([3, 5, 3]), np.array([0, 3, 39])
    assert model.turned.shape == (2, 40, bilinear.WIDTH)
    want = model.words[one] @ model.turns[0] + model.words[two] @ model.turns[1]
    np.testing.assert_allclose(model.predicted(two, one)[:, :-1], want, rtol=1e-4, atol=1e-6)


@pytest.mark.parametrize("size", [1, 50, 500])
def test_log_shares_of_large_scores(size):
    scores = np.array([[1, -2, 0.5], [-1, -1.5, -3]], np.float32) * size
    found = bilinear.log_shares(scores, np.eye(3, dtype=np.float32), np.array([1, 0]))
    exact = scores.astype(float)
    np.testing.assert_allclose(found, exact[[0, 1], [1, 0]] - np.logaddexp.reduce(exact, axis=1), rtol=1e-5, atol=1e-6)


def test_bilinear_model_is_normalised():
    shares = np.full(50, 0.02)
    model = bilinear.Bilinear.start(shares)
    trainer = bilinear.Trainer(model, shares, 1)
    chain = np.arange(6000) % 50
    for _ in range(60):
        trainer.step(chain[:-2], chain[1:-1], chain[2:])
    near, far, total = model.tables
    everything = np.exp(near[3] + far[2] - total[3, 2])
    assert everything.sum() == pytest.approx(1) and everything[4] > 0.1


def test_a_step_weighs_the_noise_of_all_classes_at_once(monkeypatch):
    """Made-up words of twenty classes."""
    weighed, chance = [], bilinear.chance
    monkeypatch.setattr(bilinear, "chance", lambda score: weighed.append(score.shape) or chance(score))
    shares = np.full(200, 1 / 200)
    two, one, word = np.random.default_rng(1).integers(0, 200, (3, 1000))
    bilinear.Trainer(bilinear.Bilinear.start(shares, classes=20), shares, seed=5).step(two, one, word)
    assert weighed == [(1000,), (1000, bilinear.NOISE), (1000,), (1000, bilinear.OTHERS)]


def test_symbols_of_the_model_share_all_probability(spark, tmp_path):
    """More frequent words than one class holds, each followed by the next."""
    chain = " ".join(f"w{i}" for i in range(3000))
    spark.createDataFrame([(i, chain) for i in range(12)], "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    model = bilinear.fit(spark.read.parquet(str(tmp_path / "d")))
    net = model.net
    assert model.named == 3000 and len(net.heads) > 50
    every = np.arange(1 + bilinear.CODES + 3000)
    assert np.exp(sum(net.logs(every * 0 + 7, every * 0 + 2500, every))).sum() == pytest.approx(1, abs=1e-3)
    texts = [np.array([5, 2900, 0]), np.array([0]), np.array([8, 0])]
    for text, found in zip(texts, net.log10(texts)):
        assert np.array(found) == pytest.approx(np.array(net.log10([text])[0]), abs=1e-4)


def test_words_share_all_probability_under_the_language_model(spark, tmp_path, monkeypatch):
    """One-word texts with every seen word, an unseen one and none, which add up to
    the chance of any first word or end.  Words come from the named, the common and
    the looked-up ones."""
    monkeypatch.setattr(bilinear, "COMMON", 40)
    # Enough rare words to fill every code of the tail.
    texts = [prose(i) for i in range(8)] + ["often seen " * 20, " ".join(f"rare{i}" for i in range(4000))]
    spark.createDataFrame(enumerate(texts), "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    model = bilinear.fit(spark.read.parquet(str(tmp_path / "d")))
    seen = Counter(" ".join(texts).split())
    assert 0 < model.named < 40 < len(seen)
    rows = [(w, n, w) for w, n in seen.items()] + [("unheard", 0, "unheard"), ("", 0, None)]
    asked = spark.createDataFrame(rows, "word string, found long, text string")
    scored = {r.word: r for r in bilinear.score(asked, model).collect()}
    # The end after a word has its own price, which the network gives.
    vocabulary = bilinear.Vocabulary(model.common, model.named)
    alone = {w: r.score - (model.net.log10([vocabulary.read(w.encode())[2]])[0][0][-1] if w else 0)
             for w, r in scored.items()}
    assert sum(10 ** value for value in alone.values()) == pytest.approx(1, abs=1e-3)
    tokens = sum(seen.values()) + len(texts)
    price = lambda c: math.log10((c + 0.5) / (tokens + 0.5 * (len(seen) + 2)))
    for word, n, _ in rows:
        ends = price(len(texts))
        assert scored[word].unigram == pytest.approx(price(n) + ends if word else ends)
        assert (scored[word].n_tokens, scored[word].n_known) == ((2, 1 + (n > 0)) if word else (1, 1))


def test_texts_are_scored_a_few_at_a_time(spark, monkeypatch):
    """A worker's memory must not grow with the rows of an Arrow batch."""
    docs = spark.createDataFrame([(i, prose(i)) for i in range(20)], "doc_id long, text string")
    model, made, sizes = bilinear.fit(docs), [], []
    udf, log10 = bilinear.F.arrow_udf, bilinear.Bilinear.log10
    monkeypatch.setattr(bilinear.F, "arrow_udf", lambda f, kind: made.append(f) or udf(f, kind))
    bilinear.score(docs, model)
    monkeypatch.setattr(bilinear.Bilinear, "log10", lambda net, texts: sizes.append(len(texts)) or log10(net, texts))
    assert len(made[0](pa.array([b"some words"] * 1200))) == 1200
    assert sum(sizes) == 1200 and max(sizes) <= 500


def test_toxicity_sees_through_disguise(spark, tmp_path):
    """Made-up slurs; held-out texts spell them in disguise."""
    rows = [(i, prose(i) + (" you are a blorfing snargle" if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    texts = ["what a sn4rgl3", "s n a r g l e", "bl0rf1ng fool", prose(1000), ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r[0] for r in df.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert min(scores[:3]) > 0.5 > max(scores[3:])
