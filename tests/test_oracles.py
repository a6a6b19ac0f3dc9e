"""Queries compared with the SQL beside them, run in DuckDB on the same
Parquet tables (sf0.01 and the small table with nulls and repeats)."""

from __future__ import annotations

import pytest

from marquee.queries import (loads, matching_reports, metadata_reports, ratings_reports,
                             wiki_reports)
from oracle import compare

CASES = [
    (wiki_reports, "film_record_filter"), (wiki_reports, "wiki_dedup_counts"),
    (wiki_reports, "wiki_head_rows"), (wiki_reports, "wiki_tail_rows"),
    (wiki_reports, "wiki_slice_rows"), (wiki_reports, "wiki_imdb_ids"),
    (wiki_reports, "wiki_keep_first_by_imdb"), (wiki_reports, "wiki_key_coverage"),
    (wiki_reports, "wiki_non_string_cells"), (wiki_reports, "wiki_null_counts"),
    (wiki_reports, "wiki_sparse_key_prune"), (wiki_reports, "wiki_repeated_ids"),
    (metadata_reports, "metadata_repeated_ids"),
    (metadata_reports, "clean_film_metadata"), (metadata_reports, "metadata_adult_counts"),
    (metadata_reports, "metadata_bad_adult_rows"),
    (metadata_reports, "metadata_constant_columns"),
    (metadata_reports, "metadata_schema_profile"), (metadata_reports, "metadata_video_counts"),
    (ratings_reports, "films_with_rating_counts"), (ratings_reports, "rating_count_pivot"),
    (ratings_reports, "rating_value_counts"), (ratings_reports, "ratings_describe"),
    (ratings_reports, "ratings_histogram"), (ratings_reports, "ratings_schema_profile"),
    (ratings_reports, "unrated_films"),
    (matching_reports, "wiki_metadata_join"), (matching_reports, "title_mismatches"),
    (matching_reports, "joined_missing_titles"),
    (loads, "latest_user_ratings"), (loads, "load_ratings_table"), (loads, "ratings_stream_load"),
    (loads, "stream_rating_counts"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, data_dir, module, name):
    query = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    diff = compare(query(spark, data_dir), data_dir, sql, json_columns=("value",))
    assert diff is None, diff
