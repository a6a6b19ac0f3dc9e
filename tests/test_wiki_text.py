"""Free-text parsing of the infobox records against plain-Python rules."""

from __future__ import annotations

from collections import Counter

import brute
from marquee.queries import wiki_reports, wiki_text


def _as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_flatten_list_cells(spark, data_dir):
    got = Counter((r.pos, r.key, r.text) for r in
                  wiki_reports.flatten_list_cells(spark, data_dir).collect())
    want = Counter()
    for pos, obj in brute.records(data_dir):
        for key in ("Box office", "Budget", "Release date", "Running time"):
            if obj.get(key) is not None:
                want[(pos, key, brute.flatten(obj[key]))] += 1
    assert got == want


def test_money_range_collapse_and_box_office(spark, data_dir):
    texts = _as_map(wiki_text.money_range_collapse(spark, data_dir), "pos", "text")
    values = _as_map(wiki_text.wiki_box_office(spark, data_dir), "pos", "box_office")
    want_texts, want_values = {}, {}
    for pos, obj in brute.records(data_dir):
        if obj.get("Box office") is not None:
            t = brute.collapse(brute.flatten(obj["Box office"]))
            want_texts[pos], want_values[pos] = t, brute.parse_money(t)
    assert texts == want_texts
    assert values == want_values


def test_budget_citation_strip_and_budget(spark, data_dir):
    texts = _as_map(wiki_text.budget_citation_strip(spark, data_dir), "pos", "text")
    values = _as_map(wiki_text.wiki_budget(spark, data_dir), "pos", "budget")
    want_texts, want_values = {}, {}
    for pos, obj in brute.records(data_dir):
        if obj.get("Budget") is not None:
            t = brute.budget_clean(brute.flatten(obj["Budget"]))
            want_texts[pos], want_values[pos] = t, brute.parse_money(t)
    assert texts == want_texts
    assert values == want_values


def test_release_dates(spark, data_dir):
    got = _as_map(wiki_text.wiki_release_date(spark, data_dir), "pos", "release_date")
    want = {}
    for pos, obj in brute.records(data_dir):
        v = brute.first_present(obj, brute.RELEASE_KEYS)
        if v is not None:
            want[pos] = brute.parse_date(brute.flatten(v))
    assert got == want


def test_running_times(spark, data_dir):
    got = _as_map(wiki_text.wiki_running_time(spark, data_dir), "pos", "minutes")
    want = {}
    for pos, obj in brute.records(data_dir):
        v = brute.first_present(obj, brute.RUNNING_KEYS)
        if v is not None:
            want[pos] = brute.parse_minutes(brute.flatten(v))
    assert got == want


def test_box_office_coverage_matches_unmatched(spark, data_dir):
    import re
    cov = wiki_text.box_office_pattern_coverage(spark, data_dir).first()
    unmatched = wiki_text.box_office_unmatched(spark, data_dir).collect()
    texts = [brute.collapse(brute.flatten(o["Box office"]))
             for _, o in brute.records(data_dir) if o.get("Box office") is not None]
    word = [bool(re.search(brute.WORD, t, re.I)) for t in texts]
    group = [bool(re.search(brute.GROUP, t, re.I)) for t in texts]
    assert cov["values"] == len(texts)
    assert cov["word_form"] == sum(word)
    assert cov["group_form"] == sum(group)
    assert cov["neither"] == sum(not a and not b for a, b in zip(word, group))
    assert len(unmatched) == cov["neither"]


def test_running_time_coverage_matches_unmatched(spark, data_dir):
    import re
    cov = wiki_text.running_time_pattern_coverage(spark, data_dir).first()
    unmatched = wiki_text.running_time_unmatched(spark, data_dir).collect()
    texts = []
    for _, obj in brute.records(data_dir):
        v = brute.first_present(obj, brute.RUNNING_KEYS)
        if v is not None:
            texts.append(brute.flatten(v))
    plain = [bool(re.search(r"^[0-9]*\s*minutes$", t, re.I)) for t in texts]
    loose = [bool(re.search(r"^[0-9]*\s*m", t, re.I)) for t in texts]
    assert (cov["values"], cov["plain_minutes"], cov["loose_minutes"], cov["neither"]) == \
        (len(texts), sum(plain), sum(loose), len(texts) - sum(loose))
    assert len(unmatched) == cov["neither"]


def test_alt_titles_map(spark, data_dir):
    import json
    got = {r.pos: r.alt_titles for r in wiki_reports.alt_titles_map(spark, data_dir).collect()}
    want = {}
    for pos, obj in brute.records(data_dir):
        folded = {k: obj[k] for k in brute.ALT_KEYS if k in obj}
        want[pos] = folded or None
    assert set(got) == set(want)
    for pos, m in got.items():
        if want[pos] is None:
            assert m is None
        else:
            assert {k: (json.loads(v) if v is not None else None) for k, v in m.items()} \
                == want[pos]


def test_synonym_key_merge(spark, data_dir):
    import json
    from marquee.plans.wiki import SYNONYM_FIELD_NAMES, SYNONYM_KEYS
    rows = {r.pos: r for r in wiki_reports.synonym_key_merge(spark, data_dir).collect()}
    for pos, obj in brute.records(data_dir):
        for name, target in SYNONYM_FIELD_NAMES.items():
            v = brute.first_present(obj, SYNONYM_KEYS[target])
            got = rows[pos][name]
            assert (json.loads(got) if got is not None else None) == v


def test_wiki_typed_films(spark, data_dir):
    got = {r.pos: r for r in wiki_text.wiki_typed_films(spark, data_dir).collect()}
    kept = brute.kept_films(data_dir)
    assert set(got) == {pos for pos, _ in kept}
    for pos, obj in kept:
        row = got[pos]
        assert row.imdb_id == brute.imdb_id(obj)
        assert row.title == (obj.get("title") if isinstance(obj.get("title"), str) else None)
        box = obj.get("Box office")
        assert row.box_office == (brute.parse_money(brute.collapse(brute.flatten(box)))
                                  if box is not None else None)
        rt = brute.first_present(obj, brute.RUNNING_KEYS)
        assert row.running_time == (brute.parse_minutes(brute.flatten(rt))
                                    if rt is not None else None)


def test_clean_wiki_films_prunes_sparse_merged_keys(spark, data_dir):
    import json
    from marquee.plans.wiki import (ALT_TITLE_KEYS, PARSED_KEYS, PROTECTED_KEYS, SYNONYM_KEYS,
                                    column_names_for)
    kept = brute.kept_films(data_dir)
    merged = []
    for pos, obj in kept:
        rec = {k: v for k, v in obj.items() if k not in ALT_TITLE_KEYS}
        alt = {k: obj[k] for k in ALT_TITLE_KEYS if k in obj}
        listed = {k for keys in SYNONYM_KEYS.values() for k in keys}
        out = {k: v for k, v in rec.items() if k not in listed}
        for target, keys in SYNONYM_KEYS.items():
            present = [k for k in keys if k in rec]
            if present:
                out[target] = rec[present[0]]
        merged.append((pos, out, alt or None))
    rows = len(merged)
    non_null = {}
    for _, rec, _ in merged:
        for k, v in rec.items():
            non_null[k] = non_null.get(k, 0) + (v is not None)
    keep = sorted(k for k, n in non_null.items()
                  if k not in PARSED_KEYS and (rows - n < 0.9 * rows or k in PROTECTED_KEYS))
    keep += [k for k in PROTECTED_KEYS if k not in non_null and k not in PARSED_KEYS]
    alt_rows = sum(a is not None for _, _, a in merged)
    fixed = ["pos", "imdb_id", "alt_titles", "box_office", "budget", "release_date",
             "running_time"]
    names = column_names_for(keep, set(fixed))
    want_cols = ["pos", "imdb_id"] + (["alt_titles"] if rows - alt_rows < 0.9 * rows else []) \
        + [names[k] for k in keep] + ["box_office", "budget", "release_date", "running_time"]
    df = wiki_text.clean_wiki_films(spark, data_dir)
    assert df.columns == want_cols
    got = {r.pos: r for r in df.collect()}
    assert set(got) == {p for p, _, _ in merged}
    for pos, rec, _ in merged:
        row = got[pos]
        for k in keep:
            cell = row[names[k]]
            value = json.loads(cell.toJson()) if cell is not None else None
            assert value == rec.get(k)
