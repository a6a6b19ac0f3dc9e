"""Broken or unusual input fails the job or is kept; it never vanishes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

import brute
from marquee.functions.casts import strict_cast, strict_integral_number
from marquee.operators.profile import describe_numeric
from marquee.operators.ratings import distinct_rating_values, pivot_counts, rating_value_counts
from marquee.operators.rows import sample_rows
from marquee.plans.etl import parquet_targets, run_etl
from marquee.queries import loads, wiki_text
from marquee.queries.common import metadata, ratings, wiki
from marquee.session import default_checkpoint_root


def test_pivot_takes_any_number_of_rating_values(spark):
    log = spark.range(1500).select(F.lit(1).alias("userId"), F.lit(7).alias("movieId"),
                                   (F.col("id") / 4).alias("rating"))
    counts = rating_value_counts(log)
    wide = pivot_counts(counts, distinct_rating_values(counts)).first()
    assert len(wide) == 1501 and set(wide[1:]) == {1}


def test_describe_reads_one_value(spark):
    row = describe_numeric(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x").first()
    assert (row["count"], row.q25, row.q75, row["std"]) == (2, 2.0, 2.0, 0.0)


@pytest.mark.parametrize("text", ["5f", "7d", "0x1p3", "NaN", "Infinity", "x", ""])
def test_only_decimal_text_is_a_number(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    for column in (strict_cast(F.col("v"), "double", "v"), strict_integral_number(F.col("v"), "v")):
        with pytest.raises(Exception, match="not a"):
            df.select(column).collect()


def test_large_counts_stay_exact(spark):
    df = spark.createDataFrame([("9007199254740993",), ("12.0",), (None,)], "v string")
    assert [r[0] for r in df.select(strict_integral_number(F.col("v"), "v")).collect()] == [
        9007199254740993, 12, None]


def test_sample_does_not_depend_on_splits(spark):
    df = spark.range(1000).withColumn("x", F.col("id") % 7)
    one, many = [sorted(sample_rows(df.repartition(n), 5, seed=1).collect()) for n in (1, 6)]
    assert one == many and len(one) == 5


def test_load_over_an_existing_table_writes_nothing(spark, sf001, tmp_path):
    targets = parquet_targets(str(tmp_path))
    spark.range(1).write.parquet(targets["movies"].path)
    with pytest.raises(FileExistsError, match="movies"):
        run_etl(wiki(spark, sf001), metadata(spark, sf001), ratings(spark, sf001), targets)
    assert [p.name for p in tmp_path.iterdir()] == ["movies"]


def test_streams_read_a_table_of_several_files(spark, sf001, tmp_path):
    table = ratings(spark, sf001)
    table.repartition(3).write.parquet(str(tmp_path / "film_ratings.parquet"))
    assert loads.ratings_stream_load(spark, str(tmp_path)).count() == table.count()


def test_checkpoint_folder_is_shared_or_refused():
    assert default_checkpoint_root("local[4]", "file:/home/me", "/w") == "/w/_marquee_checkpoints"
    assert default_checkpoint_root("yarn", "hdfs://n/user/me", "/w") == "hdfs://n/user/me/_marquee_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        default_checkpoint_root("yarn", "file:/home/me", "/w")


def test_budget_forms_before_and_after_footnotes(spark, data_dir):
    forms = [re.compile(p, re.IGNORECASE) for p in (brute.WORD, brute.GROUP)]
    texts = {pos: brute.collapse(brute.flatten(o["Budget"])) for pos, o in brute.records(data_dir)
             if o.get("Budget") is not None}
    free = lambda text: not any(p.search(text) for p in forms)
    expected = {pos: (t, c, free(t), free(c)) for pos, t in texts.items()
                for c in [re.sub(brute.CITE, "", t)] if free(t) or free(c)}
    rows = wiki_text.budget_unmatched(spark, data_dir).collect()
    assert {r.pos: tuple(r[1:]) for r in rows} == expected
    coverage = {r.stage: r for r in wiki_text.budget_pattern_coverage(spark, data_dir).collect()}
    for i, stage in enumerate(("before", "after")):
        assert coverage[stage]["values"] == len(texts)
        assert coverage[stage].neither == sum(e[2 + i] for e in expected.values())
