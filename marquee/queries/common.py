"""Shared helpers for the named queries: loading the three sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.catalog import read_film_metadata, read_film_ratings, read_wiki_records


def wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw infobox records of a data folder."""
    return read_wiki_records(spark, data_dir)


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metadata export rows of a data folder."""
    return read_film_metadata(spark, data_dir)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating log of a data folder."""
    return read_film_ratings(spark, data_dir)
