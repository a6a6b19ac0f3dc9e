"""Reports whose result is not fixed, checked by the properties they
promise: rank bounds, membership, counts and repeatability."""

from __future__ import annotations

from collections import Counter

import duckdb

from marquee.queries import loads, metadata_reports, ratings_reports


def _ratings(data_dir):
    return [r[0] for r in duckdb.sql(
        f"SELECT rating FROM '{data_dir}/film_ratings.parquet' WHERE rating IS NOT NULL").fetchall()]


def test_approx_quantiles_within_rank_bound(spark, data_dir):
    values = _ratings(data_dir)
    n = len(values)
    rows = ratings_reports.ratings_approx_quantiles(spark, data_dir).collect()
    assert sorted(r.q for r in rows) == [0.25, 0.5, 0.75]
    for r in rows:
        below = sum(v < r.rating for v in values)
        at_most = sum(v <= r.rating for v in values)
        assert r.rating in set(values)
        assert below <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n


def test_metadata_sample_rows_are_input_rows(spark, data_dir):
    cur = duckdb.sql(f"SELECT * FROM '{data_dir}/film_metadata.parquet'")
    table = Counter(cur.fetchall())
    first = [tuple(r) for r in metadata_reports.metadata_sample_rows(spark, data_dir).collect()]
    assert len(first) == min(5, sum(table.values()))
    for row, times in Counter(first).items():
        assert table[row] >= times
    again = [tuple(r) for r in metadata_reports.metadata_sample_rows(spark, data_dir).collect()]
    assert sorted(first, key=repr) == sorted(again, key=repr)


def test_load_metrics_counts_every_row(spark, data_dir):
    n = duckdb.sql(f"SELECT count(*) FROM '{data_dir}/film_ratings.parquet'").fetchall()[0][0]
    row = loads.load_metrics(spark, data_dir).first()
    assert row.rows_loaded == n and row.elapsed_seconds >= 0


def test_refresh_replaces_tables(spark, sf001):
    first = {r.table: r.rows_loaded for r in loads.run_etl(spark, sf001).collect()}
    refreshed = {r.table: r.rows_loaded for r in loads.refresh_catalog(spark, sf001).collect()}
    assert first == refreshed
    assert set(first) == {"movies", "ratings", "movies_with_ratings"}
    assert first["movies"] == first["movies_with_ratings"]
