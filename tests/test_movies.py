"""Matching and the film tables against a plain-Python statement of the
rules, on sf0.01 and on the small table with nulls and repeats."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

import brute
from marquee.plans.movies import MOVIES_COLUMNS
from marquee.queries import matching_reports as mr


def _meta_rows(data_dir):
    cur = duckdb.sql(f"SELECT * FROM '{data_dir}/film_metadata.parquet' WHERE adult = 'False'")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _num(text):
    return None if text is None else float(text)


def _pairs(data_dir):
    """(wiki film, metadata row) pairs with the wiki side's typed values."""
    meta_by_id = {}
    for m in _meta_rows(data_dir):
        if m["imdb_id"] is not None:
            meta_by_id.setdefault(m["imdb_id"], []).append(m)
    out = []
    for pos, obj in brute.kept_films(data_dir):
        key = brute.imdb_id(obj)
        for m in meta_by_id.get(key, []):
            rd = brute.first_present(obj, brute.RELEASE_KEYS)
            rt = brute.first_present(obj, brute.RUNNING_KEYS)
            box, bud = obj.get("Box office"), obj.get("Budget")
            wiki = {
                "release_date": brute.parse_date(brute.flatten(rd)) if rd is not None else None,
                "running_time": brute.parse_minutes(brute.flatten(rt)) if rt is not None else None,
                "box_office": (brute.parse_money(brute.collapse(brute.flatten(box)))
                               if box is not None else None),
                "budget": (brute.parse_money(brute.budget_clean(brute.flatten(bud)))
                           if bud is not None else None),
            }
            out.append((pos, key, obj, wiki, m))
    return out


def _conflict(wiki, m):
    rk = dt.date.fromisoformat(m["release_date"]) if m["release_date"] else None
    rw = wiki["release_date"]
    return rw is not None and rk is not None and rw > dt.date(1996, 1, 1) and \
        rk < dt.date(1965, 1, 1)


def _fill(primary, fallback):
    if primary is None:
        return None
    return fallback if primary == 0 else primary


def _round(v):
    return None if v is None else round(v, 6)


def test_release_date_conflicts_and_drop(spark, data_dir):
    pairs = _pairs(data_dir)
    conflicts = Counter((p, k, int(m["id"])) for p, k, o, w, m in pairs if _conflict(w, m))
    got = Counter((r.pos, r.imdb_id, r.kaggle_id)
                  for r in mr.release_date_conflicts(spark, data_dir).collect())
    assert got == conflicts
    kept = Counter((p, k, int(m["id"])) for p, k, o, w, m in pairs if not _conflict(w, m))
    got_kept = Counter(tuple(r) for r in mr.drop_date_conflicts(spark, data_dir).collect())
    assert got_kept == kept


def test_fill_zero_from_fallback(spark, data_dir):
    want = Counter()
    for p, k, o, w, m in _pairs(data_dir):
        want[(p, k, int(m["id"]), _round(_fill(_num(m["runtime"]), w["running_time"])),
              _round(_fill(float(int(m["budget"])), w["budget"])),
              _round(_fill(_num(m["revenue"]), w["box_office"])))] += 1
    got = Counter((r.pos, r.imdb_id, r.kaggle_id, _round(r.runtime), _round(r.budget),
                   _round(r.revenue)) for r in mr.fill_zero_from_fallback(spark, data_dir).collect())
    assert got == want


def test_comparison_tables(spark, data_dir):
    pairs = _pairs(data_dir)
    width = 10_000_000
    budget = Counter((math.floor((w["budget"] or 0.0) / width), math.floor(int(m["budget"]) / width))
                     for p, k, o, w, m in pairs)
    got = Counter({(r.budget_wiki_cell, r.budget_kaggle_cell): r.pairs
                   for r in mr.budget_source_comparison(spark, data_dir).collect()})
    assert got == budget
    box = Counter((math.floor(w["box_office"] / width), math.floor((_num(m["revenue"]) or 0.0) / width))
                  for p, k, o, w, m in pairs
                  if w["box_office"] is not None and w["box_office"] < 1e9)
    got = Counter({(r.box_office_cell, r.revenue_cell): r.pairs
                   for r in mr.box_office_revenue_comparison(spark, data_dir).collect()})
    assert got == box
    years = Counter((w["release_date"].year, int(m["release_date"][:4]))
                    for p, k, o, w, m in pairs if w["release_date"] and m["release_date"])
    got = Counter({(r.year_wiki, r.year_kaggle): r.pairs
                   for r in mr.date_source_comparison(spark, data_dir).collect()})
    assert got == years


def test_language_counts(spark, data_dir):
    kept = [(o, m) for p, k, o, w, m in _pairs(data_dir) if not _conflict(w, m)]
    want = Counter(json.dumps(o.get("Language")) if o.get("Language") is not None else None
                   for o, m in kept)
    got = Counter()
    for r in mr.language_value_counts(spark, data_dir).collect():
        got[json.dumps(json.loads(r.language)) if r.language is not None else None] += r.pairs
    assert got == want
    want_orig = Counter(m["original_language"] for o, m in kept)
    got_orig = Counter({r.original_language: r.pairs
                        for r in mr.original_language_counts(spark, data_dir).collect()})
    assert got_orig == want_orig


def test_movies_core_table(spark, data_dir):
    want = Counter()
    for p, k, o, w, m in _pairs(data_dir):
        if _conflict(w, m):
            continue
        url = o.get("url") if isinstance(o.get("url"), str) else None
        want[(k, int(m["id"]), m["title"], url,
              _round(_fill(_num(m["runtime"]), w["running_time"])),
              _round(_fill(float(int(m["budget"])), w["budget"])),
              _round(_fill(_num(m["revenue"]), w["box_office"])),
              dt.date.fromisoformat(m["release_date"]) if m["release_date"] else None,
              int(float(m["vote_count"])) if m["vote_count"] is not None else None)] += 1
    got = Counter((r.imdb_id, r.kaggle_id, r.title, r.wikipedia_url, _round(r.runtime),
                   _round(r.budget), _round(r.revenue), r.release_date, r.vote_count)
                  for r in mr.movies_core_table(spark, data_dir).collect())
    assert got == want


def test_movies_table_shape_and_credits(spark, sf001):
    films = mr.movies_table(spark, sf001)
    assert films.columns == MOVIES_COLUMNS
    types = dict(films.dtypes)
    assert types["director"] == "array<string>" and types["kaggle_id"] == "bigint"
    assert types["release_date"] == "date" and types["budget"] == "double"
    kept = {p: o for p, k, o, w, m in _pairs(sf001) if not _conflict(w, m)}
    by_pos = {}
    for p, o in kept.items():
        by_pos[brute.imdb_id(o)] = o
    for r in films.collect():
        obj = by_pos[r.imdb_id]
        d = brute.first_present(obj, ["Directed by", "Director"])
        expected = None if d is None else ([d] if isinstance(d, str) else d)
        assert r.director == expected
    with_counts = mr.movies_with_ratings(spark, sf001)
    assert with_counts.count() == films.count()
    assert with_counts.columns[:31] == MOVIES_COLUMNS


def test_extra_pair_reports(spark, data_dir):
    kept = [(p, k, o, w, m) for p, k, o, w, m in _pairs(data_dir) if not _conflict(w, m)]
    missing = Counter((p, k, int(m["id"])) for p, k, o, w, m in kept if w["release_date"] is None)
    got = Counter((r.pos, r.imdb_id, r.kaggle_id)
                  for r in mr.missing_wiki_release_dates(spark, data_dir).collect())
    assert got == missing
    videos = Counter(m["video"] == "True" for _, _, _, _, m in kept)
    got = Counter({r.video: r.pairs for r in mr.movies_video_counts(spark, data_dir).collect()})
    assert got == videos
    companies = Counter()
    for p, k, o, w, m in kept:
        v = brute.first_present(o, ["Productioncompany ", "Productioncompanies ",
                                    "Production company(s)"])
        wiki_value = None if v is None else tuple([v] if isinstance(v, str) else v)
        companies[(p, wiki_value, m["production_companies"])] += 1
    got = Counter((r.pos, tuple(r.production_companies_wiki)
                   if r.production_companies_wiki is not None else None,
                   r.production_companies_kaggle)
                  for r in mr.production_company_comparison(spark, data_dir).collect())
    assert got == companies
