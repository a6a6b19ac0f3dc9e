"""Round trips through raw files, table sinks and streaming loads.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans.etl import parquet_targets, run_etl
from marquee.plans.refresh import merged_counts
from marquee.sinks.versions import current_version
from marquee.streaming.ratings_stream import (rating_file_stream, start_rating_counts,
                                              start_ratings_load)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_run_etl_then_refresh(spark, sf001):
    root = _scratch()
    from marquee.queries.common import metadata, ratings, wiki
    sources = (wiki(spark, sf001), metadata(spark, sf001), ratings(spark, sf001))
    first = run_etl(*sources, parquet_targets(root))
    with pytest.raises(Exception):
        run_etl(*sources, parquet_targets(root))
    second = run_etl(*sources, parquet_targets(root), mode="overwrite")
    assert [r.rows_loaded for r in first] == [r.rows_loaded for r in second]
    movies = spark.read.parquet(root + "/movies")
    assert len(movies.columns) == 31
    assert movies.count() == first[0].rows_loaded
    assert spark.read.parquet(root + "/ratings").count() == first[1].rows_loaded
    enriched = spark.read.parquet(root + "/movies_with_ratings")
    assert enriched.count() == movies.count()
    assert enriched.columns[-1] == "rating_5_0"


def test_etl_reads_the_rating_log_once(spark, sf001):
    from marquee.queries.common import metadata, ratings, wiki
    log, read = ratings(spark, sf001), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    run_etl(wiki(spark, sf001), metadata(spark, sf001), log.mapInArrow(counted, log.schema), parquet_targets(_scratch() + "/t"))
    assert read.value == log.count()


def _write_ratings(spark, folder, name, rows):
    (spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
     .coalesce(1).write.mode("append").parquet(os.path.join(folder, name)))


def test_stream_load_restarts_without_doubling(spark):
    work = _scratch()
    landing = os.path.join(work, "landing")
    _write_ratings(spark, landing, "a", [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (None, 11, 3.0, 5)])
    table, ckpt = os.path.join(work, "ratings"), os.path.join(work, "ckpt")

    def run():
        stream = rating_file_stream(spark, landing + "/*")
        start_ratings_load(stream, table, ckpt).awaitTermination()
        return spark.read.parquet(table)

    assert run().count() == 3
    assert run().count() == 3
    # A late row (older timestamp) arriving later still counts.
    _write_ratings(spark, landing, "b", [(2, 10, 1.0, 1)])
    assert run().count() == 4


def test_stream_counts_keep_running_totals(spark):
    work = _scratch()
    landing = os.path.join(work, "landing")
    _write_ratings(spark, landing, "a", [(1, 10, 4.0, 100), (None, 10, 4.0, 100)])
    table, ckpt = os.path.join(work, "counts"), os.path.join(work, "ckpt")

    def run():
        stream = rating_file_stream(spark, landing + "/*")
        start_rating_counts(stream, table, ckpt).awaitTermination()
        return {(r.movieId, r.rating): r["count"]
                for r in merged_counts(spark, current_version(spark, table)).collect()}

    assert run() == {(10, 4.0): 1}
    _write_ratings(spark, landing, "b", [(2, 10, 4.0, 1), (3, 12, 2.5, 7), (4, None, 1.0, 7)])
    assert run() == {(10, 4.0): 2, (12, 2.5): 1}
    assert run() == {(10, 4.0): 2, (12, 2.5): 1}


def test_stopped_load_resumes_without_loss_or_repeats(spark):
    import time
    work = _scratch()
    landing = os.path.join(work, "landing")
    expected = 0
    for part in range(4):
        rows = [(part, 10 + i, 0.5 * (1 + i % 10), 1000 * part + i) for i in range(25)]
        rows.append(rows[0])  # a repeated row must land twice
        _write_ratings(spark, landing, f"part{part}", rows)
        expected += len(rows)
    table, ckpt = os.path.join(work, "ratings"), os.path.join(work, "ckpt")
    first = start_ratings_load(rating_file_stream(spark, landing + "/*", max_files_per_trigger=1),
                               table, ckpt, available_now=False, processing_time="0 seconds")
    deadline = time.monotonic() + 120
    while time.monotonic() < deadline and not any(
            p.get("numInputRows", 0) > 0 for p in first.recentProgress):
        time.sleep(0.2)
    first.stop()
    start_ratings_load(rating_file_stream(spark, landing + "/*", max_files_per_trigger=1),
                       table, ckpt).awaitTermination()
    loaded = spark.read.parquet(table)
    assert loaded.count() == expected
    assert loaded.distinct().count() == expected - 4
