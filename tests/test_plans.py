"""Physical plans of every named query: native expressions only, no
all-pairs joins, and column pruning at the rating-log scan."""

from __future__ import annotations

import inspect
import os

import pytest

from marquee.queries import (loads, matching_reports, metadata_reports, ratings_reports,
                             wiki_reports, wiki_text)

MODULES = [wiki_reports, wiki_text, metadata_reports, ratings_reports, matching_reports, loads]
QUERIES = {name: fn for m in MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
           if fn.__module__ == m.__name__ and not name.startswith("_")
           and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
             "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_native_and_pairwise_free(spark, data_root, name):
    df = QUERIES[name](spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"
    # The only windows allowed rank small per-file tables, never records.
    assert "Window [" not in plan or "_file" in plan, name


def test_rating_scans_read_only_needed_columns(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = _plan(ratings_reports.rating_value_counts(spark, data_dir))
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(movieId), IsNotNull(rating)]" in plan
    plan = _plan(ratings_reports.ratings_approx_quantiles(spark, data_dir))
    assert "ReadSchema: struct<rating:double>" in plan


def test_rating_counts_aggregate_before_the_shuffle(spark, data_root):
    plan = _plan(ratings_reports.rating_value_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in plan
