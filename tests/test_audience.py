"""What the rating log says about films: similar ones and monthly charts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import similar
from marquee.queries import loads, ratings_reports
from marquee.queries.matching_reports import movies_core_table
from marquee.sources.catalog import RATINGS_SCHEMA
from marquee.streaming.charts import current_charts, start_monthly_charts
from marquee.streaming.ratings_stream import rating_file_stream
from oracle import compare


@pytest.mark.parametrize("module,name", [(ratings_reports, "similar_films"), (loads, "monthly_film_charts")],
                         ids=["similar_films", "monthly_film_charts"])
def test_report_matches_sql(spark, data_dir, module, name):
    ids = [r.kaggle_id for r in movies_core_table(spark, data_dir).select("kaggle_id").distinct().collect()]
    sql = getattr(module, name.upper() + "_SQL").strip()
    films = f"WITH films AS (SELECT unnest({[i for i in ids if i is not None]}::BIGINT[]) AS kaggle_id), "
    diff = compare(getattr(module, name)(spark, data_dir), data_dir, films + sql.removeprefix("WITH "))
    assert diff is None, diff


def test_likes_are_paired_over_several_blocks(spark, monkeypatch):
    """Two users like all films, one likes some of them twice."""
    monkeypatch.setattr(similar, "BLOCK", 7)
    rows = [(u, f) for u in (1, 2) for f in range(40)] + [(3, f) for f in (3, 5, 8, 3)]
    found = similar.similar_films(spark.createDataFrame(rows, "userId long, movieId long"), min_common=2, top=50)
    assert found.count() == 40 * 39
    both = {(r.kaggle_id, r.similar_id): (r["rank"], r.common_users, r.similarity) for r in found.collect()}
    assert both[3, 5] == (1, 3, 1.0) and both[5, 3] == (1, 3, 1.0) and both[3, 0] == (3, 2, pytest.approx(2 / 3))
    assert similar.similar_films(spark.createDataFrame([], "userId long, movieId long")).count() == 0


def test_likes_of_few_films_stay_in_one_row(spark):
    """However many films there are; only the user with very many likes has several rows."""
    rows = [(u, u * 20 + f) for u in range(50) for f in range(20)] + [(99, f) for f in range(2 * similar.BLOCK)]
    found = similar.paired_blocks(spark.createDataFrame(rows, "userId long, movieId long")).collect()
    assert sorted(r.userId for r in found) == [*range(50), 99, 99, 99]
    assert all(sorted(r.films) == sorted(r.others) == [r.userId * 20 + f for f in range(20)] for r in found if r.userId < 50)


def test_charts_follow_late_ratings_and_restarts(spark, tmp_path):
    """The second file holds a late rating that changes January's order; an empty
    start between the files changes nothing."""
    january, march = 1704067200, 1709251200
    files = [[(1, 7, 4.0, january), (2, 7, 2.0, january), (1, 8, 5.0, january), (None, 8, 1.0, january), (1, 9, 3.0, january)],
             [(2, 8, 4.0, january + 60), (3, 8, 3.0, january), (3, 8, None, january), (1, 7, 1.0, march)]]
    source, root = str(tmp_path / "log"), str(tmp_path / "charts")
    films = spark.createDataFrame([(7,), (8,), (8,)], "kaggle_id long")
    found = []
    for rows in [*files, None]:
        if rows:
            spark.createDataFrame(rows, RATINGS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            start_monthly_charts(rating_file_stream(spark, source, max_files_per_trigger=1), films, root,
                                 str(tmp_path / "checkpoint")).awaitTermination()
        rows = current_charts(spark, root).withColumn("month", F.col("month").cast("string")).collect()
        found.append(sorted(tuple(r) for r in rows))
    assert found[0] == [("2024-01-01", 1, 7, 2, 3.0), ("2024-01-01", 2, 8, 1, 5.0)]
    assert found[1] == found[2] == [("2024-01-01", 1, 8, 3, 4.0), ("2024-01-01", 2, 7, 2, 3.0), ("2024-03-01", 1, 7, 1, 1.0)]
