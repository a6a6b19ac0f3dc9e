"""Tables that are published together, and rating counts that grow by deltas."""

from __future__ import annotations

from collections import Counter

import pytest

from marquee.plans import refresh
from marquee.sinks.versions import Version, current_version, publish_version
from marquee.sources.catalog import RATINGS_SCHEMA
from marquee.streaming.ratings_stream import rating_file_stream, start_rating_counts


def test_readers_keep_their_version(spark, tmp_path):
    root = str(tmp_path)
    assert current_version(spark, root) == Version()
    for n in (1, 2):
        spark.range(n).write.parquet(f"{root}/t{n}")
    first = publish_version(spark, root, Version(), {"t": [f"{root}/t1"], "u": [f"{root}/t1"]})
    publish_version(spark, root, first, {"t": [f"{root}/t1", f"{root}/t2"]}, {"batch": 3})
    second = current_version(spark, root)
    assert (second.number, second.notes) == (2, {"batch": 3})
    assert [first.read(spark, "t").count(), second.read(spark, "t").count(), second.read(spark, "u").count()] == [1, 3, 1]
    with pytest.raises(FileExistsError, match="another job"):
        publish_version(spark, root, first, {"t": [f"{root}/t2"]})
    assert current_version(spark, root) == second


def test_refresh_counts_only_new_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "MOST_DELTAS", 2)
    root, log = str(tmp_path / "catalog"), str(tmp_path / "log")
    films = spark.createDataFrame([("a", 10), ("b", 10), ("c", 12)], "imdb_id string, kaggle_id long")
    arrivals = [[(1, 10, 4.0, 5), (None, 12, 4.0, 5)], [(1, 10, 4.0, 5), (2, 12, 0.5, 5), (2, 99, 1.0, 5)],
                [(3, 10, 4.0, 9), (3, 10, 4.0, 9), (None, 10, 0.5, 1), (4, 12, None, 1)], [(5, 12, 0.5, 1)]]
    total, seen = Counter(), []
    for run, rows in enumerate(arrivals):
        spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        new = Counter((film, value) for user, film, value, _ in rows if user and value)
        if run == 0:
            refresh.load_films(spark, root, films, [log])
        else:
            changed = refresh.refresh_ratings(spark, root, [log]).collect()
            assert set(map(tuple, changed)) == {(*k, total[k], total[k] + n) for k, n in new.items() if k[0] != 99}
        total += new
        version = current_version(spark, root)
        rated = version.read(spark, refresh.RATED).collect()
        assert len(rated) == 3
        assert all(r.rating_4_0 == total[r.kaggle_id, 4.0] for r in rated)
        assert run == 0 or all(r.rating_0_5 == total[r.kaggle_id, 0.5] for r in rated)
        seen.append(len(version.tables[refresh.COUNTS]))
    assert seen == [1, 2, 2, 2]
    assert refresh.refresh_ratings(spark, root, [log]).count() == 0
    assert current_version(spark, root) == version


def test_replayed_batch_is_counted_once(spark, tmp_path):
    log, root = str(tmp_path / "log"), str(tmp_path / "counts")
    spark.createDataFrame([(1, 10, 4.0, 5)], RATINGS_SCHEMA).write.parquet(log)
    checkpoint = str(tmp_path / "checkpoint")
    start_rating_counts(rating_file_stream(spark, log), root, checkpoint).awaitTermination()
    # As if the job had died after the batch was published, before it was noted.
    (tmp_path / "checkpoint" / "commits" / "0").unlink()
    (tmp_path / "checkpoint" / "commits" / ".0.crc").unlink()
    start_rating_counts(rating_file_stream(spark, log), root, checkpoint).awaitTermination()
    assert refresh.merged_counts(spark, current_version(spark, root)).collect() == [(10, 4.0, 1)]
