"""Whitening and nearest neighbours against plain numpy over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import neighbours, whitening
from marquee.llm.queries import nearest_vectors, whitened_vectors
from pyspark.sql import functions as F


def sound(spark, data_dir):
    """Ids and vectors of the rows whose entries are all finite."""
    rows = [r for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)


def nearest_by_force(ids, vectors, query, k):
    away = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
    order = [i for i in np.lexsort((ids, away)) if i != query][:k]
    return [(int(ids[i]), float(away[i])) for i in order]


def test_whitened_tables(spark, data_dir):
    ids, vectors = sound(spark, data_dir)
    x = np.floor(64 * vectors).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    want = centred @ directions[:, :32] / np.sqrt(variances[:32])
    rows = whitened_vectors(spark, data_dir).toPandas()
    assert len(rows) == 32 * n and set(rows.n) == {n} and rows.identity_error.max() < 1e-9
    found = rows.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-8)
    assert np.allclose(rows.groupby("component").explained.first(), (variances / variances.sum())[:32])
    assert (rows.groupby("vec_id").deviation.first().loc[ids] == ((n * x - sums) ** 2).sum(1)).all()


def test_dependent_and_constant_dimensions_leave_fewer_components(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 1000, (300, 2))
    x = np.column_stack([x, x.sum(1), np.full(300, 7)])
    table = spark.createDataFrame([(row,) for row in x.tolist()], "x array<long>")
    model = whitening.fit_whitening(table)
    assert model.components.shape == (4, 2)
    assert whitening.identity_error(table, model) < 1e-9
    assert model.total == pytest.approx(np.trace(np.cov(x.T, bias=True)))


def test_whitening_odd_tables(spark):
    assert whitening.fit_whitening(spark.createDataFrame([], "x array<long>")) is None
    same = spark.createDataFrame([([5, 6], 1, "kept")] * 3, "x array<long>, deviation int, other string")
    model = whitening.fit_whitening(same.select("x"))
    rows = whitening.whiten(same, "x", model).collect()
    assert [(r.other, r.deviation, r.whitened) for r in rows] == [("kept", 0, [])] * 3
    vectors = spark.createDataFrame([(None,), ([],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([0.0],)],
                                    "v array<double>")
    assert [r.ok for r in vectors.select(whitening.usable(F.col("v")).alias("ok")).collect()] == [False] * 5 + [True]


def test_nearest_in_tables(spark, data_dir):
    ids, vectors = sound(spark, data_dir)
    found = {}
    for r in nearest_vectors(spark, data_dir).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    queries = [i for i in range(len(ids)) if ids[i] % 100 == 0]
    assert set(found) == {ids[i] for i in queries}
    met = 0
    for i in queries:
        want = nearest_by_force(ids, vectors, i, 10)
        met += len({v for v, _ in want} & {v for v, _ in found[ids[i]].values()})
        assert sorted(found[ids[i]]) == list(range(1, 11))
    assert met >= 0.9 * 10 * len(queries)


def test_windows_meet_most_neighbours(spark, monkeypatch):
    """Small blocks and clustered vectors, so that windows are far narrower than the table."""
    monkeypatch.setattr(neighbours, "BLOCK", 128)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(100, 16)), 40, axis=0) + 0.05 * rng.normal(size=(4000, 16))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "id long, v array<double>")
    rows = neighbours.nearest(table, "id", "v", F.col("id") % 40 == 0, k=5).collect()
    want = {(i, v) for i in range(0, 4000, 40) for v, _ in nearest_by_force(np.arange(4000), x, i, 5)}
    assert len(rows) == 500 and len(want & {(r.query_id, r.id) for r in rows}) >= 0.9 * 500


def test_copies_are_neighbours_in_order_of_id(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(40, [1.0, 3.0]), (41, [0.0, 0.0]), (42, None), (43, [1.0, None]),
                                                  (None, [1.0, 2.0]), (44, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = neighbours.nearest(table, "id", "v", F.col("id").isin(2, 30, 40, 41), k=3).collect()
    assert {(r.query_id, r["rank"], r.id, r.score) for r in found} == {
        (2, 1, 0, 0.0), (2, 2, 1, 0.0), (2, 3, 3, 0.0), (30, 1, 0, 0.0), (30, 2, 1, 0.0), (30, 3, 2, 0.0),
        (40, 1, 0, 1.0), (40, 2, 1, 1.0), (40, 3, 2, 1.0)}


def test_nothing_to_search(spark):
    assert not neighbours.nearest(spark.createDataFrame([], "id long, v array<double>"), "id", "v", F.lit(True)).collect()
    one = spark.createDataFrame([(0, [1.0])], "id long, v array<double>")
    assert not neighbours.nearest(one, "id", "v", F.lit(True)).collect()


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
