"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.functions.casts import flag_to_boolean, strict_cast, strict_integral_number
from marquee.functions.cells import (extract_imdb_id, first_present, flatten_cell,
                                     json_kind, parse_record, to_string_array)
from marquee.functions.patterns import java_regex
from marquee.functions.text import (clean_budget_text, collapse_money_range, parse_money,
                                    parse_release_date, parse_running_time)


def _eval(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


MONEY_CASES = [
    ("$12.5 million", 12500000.0), ("US$2 Billion", 2000000000.0), ("$5 millon", 5000000.0),
    ("$1,234,567", 1234567.0), ("$10–12 million", 12000000.0),
    ("$3 million (US)", 3000000.0), ("$5 million (1990–91)", None), ("$500", None),
    ("$1500000", None), ("£5 million", None), ("$1,234 million", None), ("$1.234", 1.234),
    ("$1.234.567", None), ("unknown", None), ("$ 12 million", 12000000.0),
    ("about $ 7.5 MILLION total", 7500000.0), (None, None),
]


def test_parse_money(spark):
    values = [c[0] for c in MONEY_CASES]
    got = _eval(spark, values, lambda c: parse_money(collapse_money_range(c)))
    assert got == [c[1] for c in MONEY_CASES]


def test_budget_citations(spark):
    got = _eval(spark, ["$4[2] million", "$7 million[1]", "$6[10] [11]million"],
                clean_budget_text)
    assert got == ["$4million", "$7 million", "$6million"]
    assert _eval(spark, ["$4[2] million"], lambda c: parse_money(clean_budget_text(c))) \
        == [4000000.0]


DATE_CASES = [
    ("March 15, 2003", dt.date(2003, 3, 15)), ("2003-03-15", dt.date(2003, 3, 15)),
    ("2003/03/15", dt.date(2003, 3, 15)), ("March 2003", dt.date(2003, 3, 1)),
    ("15 March 2003", dt.date(2003, 3, 1)), ("2003", dt.date(2003, 1, 1)),
    ("march 15, 2003", dt.date(2003, 1, 1)), ("July 4, 1997", dt.date(1997, 1, 1)),
    ("1997-07-04", dt.date(1997, 1, 1)), ("1999 March 15, 2003", dt.date(1999, 1, 1)),
    ("unknown", None), ("February 30, 2001", None),
    ("March 15, 2003 ( 2003-03-15 )", dt.date(2003, 3, 15)),
    ("March 15, 2003", dt.date(2003, 3, 15)), (None, None),
]


def test_parse_release_date(spark):
    got = _eval(spark, [c[0] for c in DATE_CASES], parse_release_date)
    assert got == [c[1] for c in DATE_CASES]


DURATION_CASES = [
    ("102 minutes", 102), ("102 min", 102), ("95 minutes 110 minutes", 95),
    ("1 hour 30 minutes", 90), ("1h 30m", 90), ("2 hours", 120), ("102 Minutes", None),
    ("unknown", None), ("95–100 minutes", 100), (None, None),
]


def test_parse_running_time(spark):
    got = _eval(spark, [c[0] for c in DURATION_CASES], parse_running_time)
    assert got == [c[1] for c in DURATION_CASES]


def test_java_regex_translation():
    assert java_regex(r"\s\d") == r"(?d)[\p{IsWhite_Space}][0-9]"
    assert java_regex(r"[\s,]x", ignore_case=True) == r"(?iud)[\p{IsWhite_Space},]x"
    assert java_regex(r"\$\.") == r"(?d)\$\."


JSON_CELLS = ['"text"', '["a", "b"]', '[]', '1500000', '[1, "z"]', 'null', '{"k": 1}',
              '["a", null]', 'true']


def test_flatten_and_arrays(spark):
    df = spark.createDataFrame([(i, '{"v": %s}' % c) for i, c in enumerate(JSON_CELLS)],
                               "i int, r string")
    v = parse_record(F.col("r"))["v"]
    rows = df.select("i", flatten_cell(v).alias("flat"), to_string_array(v).alias("arr"),
                     json_kind(v).alias("kind")).orderBy("i").collect()
    flat = [r.flat for r in rows]
    assert flat[:4] == ["text", "a b", "", "1500000"]
    assert json.loads(flat[4]) == [1, "z"]
    assert flat[5] is None
    assert json.loads(flat[6]) == {"k": 1}
    assert json.loads(flat[7]) == ["a", None]
    assert [r.arr for r in rows][:3] == [["text"], ["a", "b"], []]
    assert [r.kind for r in rows] == ["string", "array", "array", "number", "array", "null",
                                      "object", "array", "boolean"]


def test_first_present_prefers_null_key(spark):
    df = spark.createDataFrame([('{"Written by": null, "Story by": "S"}',),
                                ('{"Story by": "S", "Writer(s)": "W"}',), ('{}',)], "r string")
    keys = ["Written by", "Story by", "Writer(s)"]
    out = df.select(F.to_json(first_present(parse_record(F.col("r")), keys)).alias("o")).collect()
    assert [r.o for r in out] == ["null", '"S"', None]


def test_extract_imdb_id(spark):
    got = _eval(spark, ["https://x/title/tt12345678/", "tt123", None, "a tt0000001 tt0000002"],
                extract_imdb_id)
    assert got == ["tt1234567", None, None, "tt0000001"]


def test_strict_casts(spark):
    ok = _eval(spark, ["12", None, " 7 "], lambda c: strict_cast(c, "bigint", "budget"))
    assert ok == [12, None, 7]
    with pytest.raises(Exception, match="budget"):
        _eval(spark, ["12", "abc"], lambda c: strict_cast(c, "bigint", "budget"))
    with pytest.raises(Exception, match="id"):
        _eval(spark, ["1", None], lambda c: strict_cast(c, "bigint", "id", required=True))
    assert _eval(spark, ["12.0", None], lambda c: strict_integral_number(c, "vote_count")) \
        == [12, None]
    with pytest.raises(Exception, match="vote_count"):
        _eval(spark, ["12.5"], lambda c: strict_integral_number(c, "vote_count"))


def test_flag_to_boolean(spark):
    assert _eval(spark, ["True", "true", None, "False", " True"], flag_to_boolean) == \
        [True, False, False, False, False]


def test_release_date_all_days(spark):
    got = _eval(spark, ["July 4, 1997", "1997-07-04", "March 15, 2003", "July 40, 1997"],
                lambda c: parse_release_date(c, all_days=True))
    assert got == [dt.date(1997, 7, 4), dt.date(1997, 7, 4), dt.date(2003, 3, 15),
                   dt.date(1997, 1, 1)]


def test_year_zero_is_not_a_date(spark):
    from marquee.functions.casts import strict_date
    assert _eval(spark, ["0000-03-15", "0001"], parse_release_date) == [None, dt.date(1, 1, 1)]
    with pytest.raises(Exception, match="release_date"):
        _eval(spark, ["0000-01-01"], lambda c: strict_date(c, "release_date"))


def test_running_time_without_hour_forms(spark):
    got = _eval(spark, ["1h 30m", "102 min"], lambda c: parse_running_time(c, hour_forms=False))
    assert got == [None, 102]


def test_lenient_metadata(spark):
    from marquee.plans.metadata import clean_film_metadata
    from marquee.sources.catalog import METADATA_COLUMNS
    # Made-up export rows: one clean, one with unparseable numbers and date.
    good = {c: None for c in METADATA_COLUMNS} | {"adult": "False", "id": "7", "budget": "5",
                                                 "vote_count": "3.0", "release_date": "2001-02-03"}
    bad = good | {"id": "x", "budget": "1.5", "vote_count": "2.5", "release_date": "2001-02-30"}
    df = spark.createDataFrame([tuple(r[c] for c in METADATA_COLUMNS) for r in (good, bad)],
                               ", ".join(f"{c} string" for c in METADATA_COLUMNS))
    rows = sorted(clean_film_metadata(df, strict=False).collect(), key=lambda r: r.id or 0)
    assert [(r.id, r.budget, r.vote_count, r.release_date) for r in rows] == \
        [(None, None, None, None), (7, 5, 3, dt.date(2001, 2, 3))]
    with pytest.raises(Exception):
        clean_film_metadata(df).collect()


def test_repeated_json_key_keeps_last_value(spark):
    df = spark.createDataFrame([('{"a": 1, "b": 2, "a": [3]}',), ('{"a": 1}',), ('[1]',)],
                               "r string")
    rows = df.select(F.to_json(parse_record(F.col("r"))).alias("m")).collect()
    assert json.loads(rows[0].m) == {"b": 2, "a": [3]}
    assert json.loads(rows[1].m) == {"a": 1}
    assert rows[2].m is None
