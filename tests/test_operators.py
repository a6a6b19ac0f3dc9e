"""Operators on small hand-built tables, with nulls, repeats and hot keys."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from marquee.operators import rows
from marquee.operators.dedup import dedup_row_counts, keep_first_by_key
from marquee.operators.profile import (approx_quantiles, constant_columns, describe_numeric,
                                       histogram, schema_profile, value_counts)
from marquee.operators.ratings import (attach_rating_counts, pivot_counts,
                                       rating_column_name, rating_value_counts, unrated)
from marquee.operators.reconcile import (columns_differ, date_conflict, drop_flagged,
                                         fill_zero_from_fallback, join_suffixed)
from marquee.operators.records import (filter_key_presence, fold_keys_to_map, key_coverage,
                                       merge_synonym_keys, parse_records)
from marquee.operators.rows import head_rows, sample_rows, slice_rows, tail_rows


def test_keep_first_by_key_with_null_and_hot_keys(spark):
    rows = [(p, None if p % 3 == 0 else f"k{p % 5}", f"r{p}") for p in range(300)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "pos long, key string, payload string").repartition(7)
    got = {r.key: (r.pos, r.payload) for r in keep_first_by_key(df, "key").collect()}
    want = {}
    for pos, key, payload in sorted(rows):
        want.setdefault(key, (pos, payload))
    assert got == want
    again = keep_first_by_key(keep_first_by_key(df, "key"), "key")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, keep_first_by_key(df, "key").collect()))
    counts = dedup_row_counts(df, "key").first()
    assert (counts.rows_before, counts.rows_after, counts.removed) == (300, 6, 294)


def test_keep_first_plan_has_no_window(spark):
    df = spark.createDataFrame([(1, "a", "x")], "pos long, key string, payload string")
    plan = keep_first_by_key(df, "key")._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


RECORDS = [
    (0, '{"Directed by": null, "imdb_link": "tt0000001", "French": "Le", "Written by": null,'
        ' "Story by": "S", "Writer(s)": "W"}'),
    (1, '{"Director": "D", "imdb_link": "x", "No. of episodes": 3}'),
    (2, '{"Director": "D"}'),
    (3, '[1, 2]'),
    (4, 'not json'),
    (5, '{"Director": "D", "imdb_link": null, "Also known as": ["A", "B"], "Polish": null}'),
]


def test_record_filters_folds_and_merges(spark):
    df = parse_records(spark.createDataFrame(RECORDS, "pos long, record string"))
    assert sorted(r.pos for r in df.collect()) == [0, 1, 2, 5]
    films = filter_key_presence(df, any_of=["Director", "Directed by"], all_of=["imdb_link"],
                                none_of=["No. of episodes"])
    assert sorted(r.pos for r in films.collect()) == [0, 5]
    folded = {r.pos: r.alt_titles for r in
              fold_keys_to_map(df, ["French", "Also known as", "Polish"], "alt")
              .select("pos", F.col("alt").alias("alt_titles")).collect()}
    assert folded[0] == {"French": '"Le"'}
    assert folded[5] == {"Also known as": '["A","B"]', "Polish": None}
    assert folded[2] is None
    merged = merge_synonym_keys(df, {"Writer(s)": ["Written by", "Story by", "Writer(s)"]})
    values = {r.pos: r.w for r in merged.select(
        "pos", F.to_json(F.col("fields")["Writer(s)"]).alias("w")).collect()}
    assert values[0] == "null"
    assert values[2] is None
    coverage = {r.key: (r.records, r.non_null) for r in key_coverage(df).collect()}
    assert coverage["Director"] == (3, 3)
    assert coverage["imdb_link"] == (3, 2)


def test_profiles(spark):
    df = spark.createDataFrame([("a", None, "x", 1.0), ("a", None, None, 2.0),
                                ("a", None, "y", None)],
                               "c1 string, c2 string, c3 string, v double")
    assert sorted(r.column for r in constant_columns(df).collect()) == ["c1", "c2"]
    assert constant_columns(df.limit(0)).count() == 0
    prof = {r.column: (r.type, r.non_null, r.rows) for r in schema_profile(df).collect()}
    assert prof["c3"] == ("string", 2, 3) and prof["v"] == ("double", 2, 3)
    vc = {r["c3"]: r["count"] for r in value_counts(df, "c3").collect()}
    assert vc == {"x": 1, "y": 1, None: 1}


def test_describe_and_quantiles(spark):
    values = [0.5, 1.0, 1.0, 3.5, 4.0, 4.0, 5.0, None]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    d = describe_numeric(df, "r").first()
    known = [v for v in values if v is not None]
    assert d["count"] == len(known)
    assert abs(d["mean"] - statistics.mean(known)) < 1e-12
    assert abs(d["std"] - statistics.stdev(known)) < 1e-12
    qs = statistics.quantiles(known, n=4, method="inclusive")
    assert [d["q25"], d["q50"], d["q75"]] == qs
    one = describe_numeric(spark.createDataFrame([(2.0,)], "r double"), "r").first()
    assert one["std"] is None and one["q50"] == 2.0
    approx = {r.q: r.r for r in approx_quantiles(df, "r").collect()}
    assert set(approx) == {0.25, 0.5, 0.75} and all(v in known for v in approx.values())
    assert approx_quantiles(spark.createDataFrame([(None,)], "r double"), "r").count() == 0


def test_histogram_edges(spark):
    values = [0.5 + 0.5 * i for i in range(10)] + [0.95, 5.0, None]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    rows = sorted(histogram(df, "r").collect(), key=lambda r: r.bin)
    assert [r.bin for r in rows] == list(range(10))
    assert sum(r.rows for r in rows) == 12
    for r in rows:
        inside = [v for v in values if v is not None and r.lower <= v
                  and (v < r.upper or (r.bin == 9 and v <= 5.0))]
        assert r.rows == len(inside)
    flat = sorted(histogram(spark.createDataFrame([(2.0,), (2.0,)], "r double"), "r").collect(),
                  key=lambda r: r.bin)
    assert [r.rows for r in flat] == [2] + [0] * 9 and flat[3].lower == flat[3].upper == 2.0
    assert histogram(spark.createDataFrame([(None,)], "r double"), "r").count() == 0


def test_rating_counts_pivot_and_attach(spark):
    ratings = spark.createDataFrame(
        [(1, 10, 4.0), (1, 10, 4.0), (2, 10, 0.5), (None, 11, 3.0), (3, None, 2.0),
         (4, 12, None), (5, 99, 4.0)], "userId long, movieId long, rating double")
    counts = {(r.movieId, r.rating): r["count"] for r in rating_value_counts(ratings).collect()}
    assert counts == {(10, 4.0): 2, (10, 0.5): 1, (11, 3.0): 0, (99, 4.0): 1}
    rvc = rating_value_counts(ratings)
    pivot = {r.movieId: r for r in pivot_counts(rvc, [0.5, 3.0, 4.0]).collect()}
    assert pivot[10].rating_4_0 == 2 and pivot[10].rating_3_0 is None
    assert pivot[11].rating_3_0 == 0
    films = spark.createDataFrame([(10, "a"), (10, "a"), (13, "c")], "kaggle_id long, t string")
    out = attach_rating_counts(films, rvc, [0.5, 3.0, 4.0]).collect()
    assert len(out) == 3
    assert sorted((r.kaggle_id, r.rating_0_5, r.rating_3_0, r.rating_4_0) for r in out) == \
        [(10, 1, 0, 2), (10, 1, 0, 2), (13, 0, 0, 0)]
    assert sorted(r.kaggle_id for r in unrated(films, ratings).collect()) == [13]
    assert rating_column_name(0.5) == "rating_0_5" and rating_column_name(5) == "rating_5_0"


def test_reconcile_helpers(spark):
    df = spark.createDataFrame(
        [(0.0, 7.0, "a", "a", dt.date(1997, 1, 1), dt.date(1960, 1, 1)),
         (3.0, 7.0, "a", None, None, dt.date(1960, 1, 1)),
         (None, 7.0, None, None, dt.date(1996, 1, 1), dt.date(1960, 1, 1)),
         (0.0, None, "a", "b", dt.date(1997, 1, 1), None)],
        "p double, f double, a string, b string, w date, k date")
    rows = df.select(fill_zero_from_fallback(F.col("p"), F.col("f")).alias("x"),
                     columns_differ(F.col("a"), F.col("b")).alias("d"),
                     date_conflict(F.col("w"), F.col("k")).alias("c")).collect()
    assert [r.x for r in rows] == [7.0, 3.0, None, None]
    assert [r.d for r in rows] == [False, True, True, True]
    assert [r.c for r in rows] == [True, False, False, False]
    assert drop_flagged(df, date_conflict(F.col("w"), F.col("k"))).count() == 3


def test_join_suffixed(spark):
    left = spark.createDataFrame([("t1", "A", 1), (None, "N", 2)], "id string, title string, x int")
    right = spark.createDataFrame([("t1", "a"), ("t1", "b"), (None, "n")], "id string, title string")
    joined = join_suffixed(left, right, "id")
    assert sorted(joined.columns) == ["id", "title_kaggle", "title_wiki", "x"]
    assert joined.count() == 2
    assert join_suffixed(left, right, "id", null_safe=True).count() == 3


def test_rows_in_file_order(spark):
    df = spark.createDataFrame([(p, f"r{p}") for p in random.Random(2).sample(range(50), 50)],
                               "pos long, record string").repartition(5)
    assert [r.pos for r in head_rows(df, 3).collect()] == [0, 1, 2]
    assert [r.pos for r in tail_rows(df, 3).collect()] == [47, 48, 49]
    assert [r.pos for r in slice_rows(df, 10, 13).collect()] == [10, 11, 12]
    assert slice_rows(df, 60, 65).count() == 0
    sample = sample_rows(df, 5, seed=7).collect()
    assert len(sample) == 5 and len({r.pos for r in sample}) == 5
    assert sorted(r.pos for r in sample) == sorted(r.pos for r in sample_rows(df, 5, 7).collect())
    assert sample_rows(df.limit(3), 5).count() == 3


def test_null_counts_and_sparse_pruning(spark):
    from marquee.operators.profile import filter_out_of_domain, null_counts, prune_sparse_columns
    rows = [(i, None if i < 9 else "x", None if i < 8 else "y", "z") for i in range(10)]
    df = spark.createDataFrame(rows, "i int, a string, b string, c string")
    assert {r.column: r.nulls for r in null_counts(df).collect()} == \
        {"i": 0, "a": 9, "b": 8, "c": 0}
    assert prune_sparse_columns(df).columns == ["i", "b", "c"]
    assert prune_sparse_columns(df, keep=["a"]).columns == ["i", "a", "b", "c"]
    flags = spark.createDataFrame([("True",), ("False",), (" False",), (None,)], "adult string")
    assert sorted(map(str, (r.adult for r in
                            filter_out_of_domain(flags, "adult", ["True", "False"]).collect()))) \
        == [" False", "None"]


def test_records_to_table(spark):
    from marquee.operators.records import records_to_table
    df = parse_records(spark.createDataFrame(RECORDS, "pos long, record string"))
    wide = records_to_table(df.drop("record"), names={"Directed by": "directed_by"})
    assert set(wide.columns) >= {"pos", "directed_by", "Director", "imdb_link", "French"}
    rows = {r.pos: r for r in wide.collect()}
    assert rows[0].directed_by is None and rows[2].Director.toJson() == '"D"'


def test_exact_quantiles_over_one_and_many_partitions(spark, monkeypatch):
    from marquee.operators import profile
    values = [random.Random(3).randint(0, 400) / 4 for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    known = sorted(v for v in values if v is not None)

    def expected(q):
        p = q * (len(known) - 1)
        lo, hi = int(p // 1), -int(-p // 1)
        return known[lo] + (known[hi] - known[lo]) * (p - lo)

    qs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    small = profile.exact_quantiles(df, "x", qs)
    monkeypatch.setattr(profile, "QUANTILE_VALUES_PER_PARTITION", 50)
    large = profile.exact_quantiles(df, "x", qs)
    for q, a, b in zip(qs, small, large):
        assert abs(a - expected(q)) < 1e-9 and abs(b - expected(q)) < 1e-9
    empty = spark.createDataFrame([(None,)], "x double")
    assert profile.exact_quantiles(empty, "x", (0.5,)) == [None]


def test_parse_records_keeps_last_of_repeated_keys(spark):
    df = spark.createDataFrame([(0, '{"Director": "A", "imdb_link": "tt1", "Director": null}')],
                               "pos long, record string")
    parsed = parse_records(df)
    coverage = {r.key: (r.records, r.non_null) for r in key_coverage(parsed).collect()}
    assert coverage["Director"] == (1, 0)
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_slices_far_from_the_start(spark, monkeypatch):
    """Positions with large gaps, as those of several files have."""
    monkeypatch.setattr(rows, "RANGES", 1024)
    monkeypatch.setattr(rows, "SORTED_ROWS", 10)
    places = sorted([*range(200), *range(2 ** 40, 2 ** 40 + 3000, 7), 2 ** 41])
    df = spark.createDataFrame([(p,) for p in places], "pos long").coalesce(1)
    for start, stop in [(3, 5), (198, 203), (628, 640), (900, 905)]:
        assert [r.pos for r in rows.slice_rows(df, start, stop).collect()] == places[start:stop]
    low, high, before = rows.range_of_rank(df, 300, "pos")
    assert low <= places[300] <= high and df.where(f"pos between {low} and {high}").count() <= 10
    assert df.where(f"pos < {low}").count() == before
    assert not rows.slice_rows(df.limit(0), 20, 30).collect()
