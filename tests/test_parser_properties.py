"""Random texts through the Spark parsers and the plain-Python rules.

Texts are built from the pieces the formats care about -- digits, separators,
dashes, scale words, month names, footnote marks and unusual white space such
as no-break spaces and carriage returns -- so the Java regular expressions
are exercised where their dialect differs from Python's.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from marquee.functions.text import (clean_budget_text, collapse_money_range, is_loose_minutes,
                                    is_plain_minutes, parse_money, parse_release_date,
                                    parse_running_time)

SPACES = [" ", " ", "\t", "\r", "\n", " ", "　", "  "]
MONEY_PIECES = ["$", "US$", "£", "1", "2", "5", "12", "123", "1,234", ",567", ".5", ".", ",",
                "million", "Million", "millon", "billion", "BILLION", "-", "–", "—", "[3]",
                "[12]", "(", ")", "est", "a"] + SPACES
DATE_PIECES = ["January", "March", "july", "December", "1", "4", "15", "30", "2003", "1997",
               "0000", ",", "-", "/", ".", "(", ")", "x"] + SPACES
TIME_PIECES = ["1", "2", "90", "102", "h", "hr", "hour", "hours", "m", "min", "minutes",
               "Minutes", "–", "-", "x"] + SPACES


def texts(pieces):
    return st.lists(st.sampled_from(pieces), min_size=0, max_size=12).map("".join)


def _spark_values(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
BATCH = st.lists(texts(MONEY_PIECES), min_size=40, max_size=40)


@SETTINGS
@given(batch=BATCH)
def test_money_matches_python_rules(spark, batch):
    got = _spark_values(spark, batch, lambda c: F.struct(
        collapse_money_range(c).alias("box"), parse_money(collapse_money_range(c)).alias("bv"),
        clean_budget_text(c).alias("bud"), parse_money(clean_budget_text(c)).alias("bdv")))
    for text, row in zip(batch, got):
        box = brute.collapse(text)
        bud = brute.budget_clean(text)
        assert (row.box, row.bv, row.bud, row.bdv) == \
            (box, brute.parse_money(box), bud, brute.parse_money(bud)), repr(text)


@SETTINGS
@given(batch=st.lists(texts(DATE_PIECES), min_size=40, max_size=40))
def test_dates_match_python_rules(spark, batch):
    got = _spark_values(spark, batch, parse_release_date)
    for text, value in zip(batch, got):
        want = brute.parse_date(text)
        if want is not None and want.year == 0:
            want = None
        assert value == want, repr(text)


@SETTINGS
@given(batch=st.lists(texts(TIME_PIECES), min_size=40, max_size=40))
def test_running_times_match_python_rules(spark, batch):
    import re
    got = _spark_values(spark, batch, lambda c: F.struct(
        parse_running_time(c).alias("m"), is_plain_minutes(c).alias("plain"),
        is_loose_minutes(c).alias("loose")))
    for text, row in zip(batch, got):
        assert row.m == brute.parse_minutes(text), repr(text)
        assert row.plain == bool(re.search(r"^[0-9]*\s*minutes$", text, re.I)), repr(text)
        assert row.loose == bool(re.search(r"^[0-9]*\s*m", text, re.I)), repr(text)


RATING_ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)),
                                 st.integers(1, 4),
                                 st.one_of(st.none(), st.sampled_from([0.5, 1.0, 3.5, 5.0]))),
                       min_size=0, max_size=60)


@SETTINGS
@given(rows=RATING_ROWS, parts=st.integers(1, 7))
def test_rating_counts_ignore_partitioning(spark, rows, parts):
    from collections import Counter
    from marquee.operators.ratings import attach_rating_counts, pivot_counts, rating_value_counts
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double").repartition(parts)
    counts = rating_value_counts(df)
    got = {(r.movieId, r.rating): r["count"] for r in counts.collect()}
    want = Counter()
    for user, film, rating in rows:
        if rating is not None:
            want[(film, rating)] += user is not None
    assert got == dict(want)
    values = sorted({r for _, _, r in rows if r is not None})
    if values:
        pivot = pivot_counts(counts, values).collect()
        assert sum(v or 0 for r in pivot for v in list(r)[1:]) == sum(want.values())
        films = spark.createDataFrame([(f,) for f in range(0, 6)], "kaggle_id long")
        assert attach_rating_counts(films, counts, values).count() == 6
