"""Credits, genres, record outcomes and dense columns against plain Python."""

from __future__ import annotations

import ast
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
from marquee.plans import film_details as details
from marquee.plans.film_details import PEOPLE_FIELDS
from marquee.plans.movies import CREDIT_FIELDS
from marquee.plans.wiki import ALT_TITLE_KEYS, SYNONYM_KEYS
from marquee.queries import loads, matching_reports as mr, wiki_reports, wiki_text


def _names(cell):
    return [cell] if isinstance(cell, str) else cell or []


def test_film_credits(spark, data_dir):
    loaded = {r.imdb_id for r in mr.movies_core_table(spark, data_dir).collect()}
    want = Counter()
    for _, record in brute.kept_films(data_dir):
        if brute.imdb_id(record) in loaded:
            for role in PEOPLE_FIELDS:
                key = CREDIT_FIELDS[role]
                names = _names(brute.first_present(record, SYNONYM_KEYS.get(key, [key])))
                want.update((brute.imdb_id(record), role, i, n) for i, n in enumerate(names, 1) if n is not None)
    assert Counter(map(tuple, mr.film_credits(spark, data_dir).collect())) == want


def test_genre_ratings(spark, data_dir):
    loaded = {(r.imdb_id, r.kaggle_id) for r in mr.movies_core_table(spark, data_dir).collect()}
    films = defaultdict(set)
    for imdb_id, film, genres in duckdb.sql(
            f"SELECT imdb_id, CAST(id AS BIGINT), genres FROM '{data_dir}/film_metadata.parquet' "
            "WHERE adult = 'False'").fetchall():
        if (imdb_id, film) in loaded and genres and genres.startswith("["):
            for genre in ast.literal_eval(genres):
                films[genre["name"]].add(film)
    rated = {film: (n, total) for film, n, total in duckdb.sql(
        f"SELECT movieId, count(*), sum(rating) FROM '{data_dir}/film_ratings.parquet' "
        "WHERE userId IS NOT NULL AND rating IS NOT NULL GROUP BY movieId").fetchall()}
    found = {r.genre: r for r in mr.genre_ratings(spark, data_dir).collect()}
    assert found.keys() == films.keys()
    for genre, ids in films.items():
        n, total = (sum(rated.get(i, (0, 0))[k] for i in ids) for k in (0, 1))
        assert (found[genre].films, found[genre].ratings) == (len(ids), n)
        assert found[genre].mean_rating == (pytest.approx(total / n) if n else None)


def test_genre_text_that_is_no_list(spark):
    from marquee.plans.film_details import genre_names
    texts = ["[{'id': 1, 'name': \"Children's\"}, {'id': 2, 'name': 'War'}]", "[]", "/a.jpg", "{'name': 'War'}",
             "[{'id': 1, 'name': 'Dr", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] or [] for r in df.orderBy("i").select(genre_names(df.t)).collect()]
    assert found == [["Children's", "War"], [], [], [], [], []]


def test_record_outcomes_add_up(spark, data_dir):
    found = {r.pos: r for r in mr.wiki_record_outcomes(spark, data_dir).collect()}
    ids = {r.pos: r.imdb_id for r in wiki_reports.wiki_imdb_ids(spark, data_dir).collect()}
    assert {pos: r.imdb_id for pos, r in found.items()} == ids
    films = {r.pos for r in wiki_reports.film_record_filter(spark, data_dir).collect()}
    kept = {pos for pos, _ in brute.kept_films(data_dir)}
    pairs = {r.pos for r in mr.wiki_metadata_join(spark, data_dir).collect()}
    rows = Counter(r.pos for r in mr.drop_date_conflicts(spark, data_dir).collect())
    for pos, r in found.items():
        want = ("not_film" if pos not in films else "no_id" if ids[pos] is None else
                "duplicate" if pos not in kept else "no_metadata" if pos not in pairs else
                "loaded" if rows[pos] else "date_conflict")
        assert (r.outcome, r.film_rows) == (want, rows[pos])


def test_dense_columns(spark, data_dir):
    filled, films = Counter(), brute.kept_films(data_dir)
    for _, record in films:
        merged = {k for k, v in record.items() if v is not None and k not in ALT_TITLE_KEYS
                  and not any(k in keys for keys in SYNONYM_KEYS.values())} - {"imdb_id"}
        merged |= {k for k, keys in SYNONYM_KEYS.items() if brute.first_present(record, keys) is not None}
        merged |= {"alt_titles"} if record.keys() & set(ALT_TITLE_KEYS) else set()
        merged |= {"imdb_id"} if brute.imdb_id(record) else set()
        filled.update(merged)
    n = len(films)
    want = {k: n - c for k, c in filled.items() if n - c < 0.9 * n}
    assert dict(map(tuple, wiki_text.clean_wiki_films_columns(spark, data_dir).collect())) == want


def test_refresh_replaces_tables(spark, data_dir):
    found = {r.table_name: (r.rows_after_load, r.rows_after_refresh)
             for r in loads.rating_load_refresh_counts(spark, data_dir).collect()}
    films = mr.movies_core_table(spark, data_dir).count()
    rows = [duckdb.sql(f"SELECT count(*) FROM '{data_dir}/{t}.parquet'").fetchall()[0][0]
            for t in ("film_ratings", "new_ratings_1", "new_ratings_2", "new_ratings_3")]
    assert found == {"movies": (films, films), "movies_with_ratings": (films, films),
                     "ratings": (rows[0], sum(rows))}


def test_lost_films_are_linked_by_title_and_year(spark, data_dir):
    def plain(title):
        text = re.sub(r"\s+", " ", unicodedata.normalize("NFC", title or "").lower()).strip()
        return text or None

    loaded = {r.kaggle_id for r in mr.movies_core_table(spark, data_dir).select("kaggle_id").collect()}
    dates = {r.pos: r.release_date for r in wiki_text.wiki_release_date(spark, data_dir).collect()}
    outcomes = {r.pos: r.outcome for r in mr.wiki_record_outcomes(spark, data_dir).collect()}
    films = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/film_metadata.parquet").where("adult = 'False'").collect():
        if int(r.id) not in loaded and plain(r.title) and r.release_date:
            films[plain(r.title), int(r.release_date[:4])].add(int(r.id))
    want = set()
    for pos, record in brute.records(data_dir):
        if not {"Director", "Directed by"} & set(record) or "No. of episodes" in record:
            continue
        title = record.get("title") if isinstance(record.get("title"), str) else None
        found = films.get((plain(title), dates[pos].year), ()) if dates.get(pos) else ()
        if outcomes[pos] not in ("loaded", "duplicate") and len(found) == 1:
            want.add((pos, outcomes[pos], *found))
    assert set(map(tuple, mr.link_films_by_title(spark, data_dir).collect())) == want


def test_titles_that_differ_in_form_only(spark):
    df = spark.createDataFrame([("AME\u0301LIE\u00a0 Two ",), ("amélie two",), ("  ",), (None,)], "t string")
    found = df.select(details.composed(F.col("t")).alias("t")).select(details.comparable_title(F.col("t"))).collect()
    assert [r[0] for r in found] == ["am\u00e9lie two"] * 2 + [None] * 2
