"""Free-text fields of the infobox records: clean-up, format coverage and
typed values, and the clean wiki film tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import (has_money_group_form, has_money_word_form,
                                    is_loose_minutes, is_plain_minutes, parse_money,
                                    parse_release_date, parse_running_time)
from marquee.operators.profile import pattern_coverage
from marquee.operators.records import FIELDS, parse_records
from marquee.plans import wiki as wiki_plan
from marquee.queries.common import wiki


def _texts(spark: SparkSession, data_dir: str, text_of) -> DataFrame:
    parsed = parse_records(wiki(spark, data_dir))
    return (parsed.select("pos", text_of(F.col(FIELDS)).alias("text"))
            .where(F.col("text").isNotNull()))


def money_range_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-office texts with money ranges reduced to their upper bound."""
    return _texts(spark, data_dir, wiki_plan.box_office_text)


def budget_citation_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget texts with ranges collapsed and footnote marks removed."""
    return _texts(spark, data_dir, wiki_plan.budget_text)


def _money_flags(text: F.Column) -> dict[str, F.Column]:
    return {"word_form": has_money_word_form(text), "group_form": has_money_group_form(text)}


def box_office_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many box-office texts hold each money form, and neither."""
    texts = _texts(spark, data_dir, wiki_plan.box_office_text)
    return pattern_coverage(texts, _money_flags(F.col("text")))


def box_office_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-office texts holding neither money form."""
    texts = _texts(spark, data_dir, wiki_plan.box_office_text)
    flags = _money_flags(F.col("text"))
    return texts.where(~flags["word_form"] & ~flags["group_form"])


def _budget_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pos`` and each budget text before and after its footnote marks go."""
    fields = F.col(FIELDS)
    texts = parse_records(wiki(spark, data_dir)).select(
        "pos", wiki_plan.collapsed_budget_text(fields).alias("text_before"),
        wiki_plan.budget_text(fields).alias("text_after"))
    return texts.where(F.col("text_before").isNotNull())


def budget_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many budget texts hold each money form, and neither, before and after
    footnote marks are removed: what the clean-up gains."""
    texts = _budget_texts(spark, data_dir)
    before, after = [
        pattern_coverage(texts, _money_flags(F.col(f"text_{stage}"))).select(F.lit(stage).alias("stage"), "*")
        for stage in ("before", "after")]
    return before.unionByName(after)


def budget_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget texts that hold neither money form before footnote marks are
    removed, after it, or both."""
    def unmatched(text: str) -> F.Column:
        flags = _money_flags(F.col(text))
        return ~flags["word_form"] & ~flags["group_form"]

    return (_budget_texts(spark, data_dir)
            .withColumn("unmatched_before", unmatched("text_before"))
            .withColumn("unmatched_after", unmatched("text_after"))
            .where("unmatched_before or unmatched_after"))


def running_time_pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many running-time texts are 'N minutes', start like 'N m', or
    neither (not loose)."""
    texts = _texts(spark, data_dir, wiki_plan.running_time_text)
    loose = is_loose_minutes(F.col("text"))
    return pattern_coverage(texts, {"plain_minutes": is_plain_minutes(F.col("text")),
                                    "loose_minutes": loose}, rest=~loose)


def running_time_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running-time texts that do not start like a minute count."""
    texts = _texts(spark, data_dir, wiki_plan.running_time_text)
    return texts.where(~is_loose_minutes(F.col("text")))


def wiki_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box office in dollars for every record holding a value."""
    texts = _texts(spark, data_dir, wiki_plan.box_office_text)
    return texts.select("pos", parse_money(F.col("text")).alias("box_office"))


def wiki_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget in dollars for every record holding a value."""
    texts = _texts(spark, data_dir, wiki_plan.budget_text)
    return texts.select("pos", parse_money(F.col("text")).alias("budget"))


def wiki_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date for every record holding one (by key priority)."""
    texts = _texts(spark, data_dir, wiki_plan.release_date_text)
    return texts.select("pos", parse_release_date(F.col("text")).alias("release_date"))


def wiki_running_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time in minutes for every record holding one."""
    texts = _texts(spark, data_dir, wiki_plan.running_time_text)
    return texts.select("pos", parse_running_time(F.col("text")).alias("minutes"))


def wiki_typed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per deduplicated wiki film."""
    return wiki_plan.wiki_typed_films(wiki(spark, data_dir))


def clean_wiki_films_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that are dense enough for the wide wiki table, and their nulls."""
    return wiki_plan.dense_columns(wiki(spark, data_dir))


def clean_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide, typed, deduplicated wiki film table with sparse keys pruned."""
    return wiki_plan.clean_wiki_films(wiki(spark, data_dir))
