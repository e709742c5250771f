"""Check that each query returns the same schema and rows as its reference SQL."""

import pytest

from millrace.llm import queries, sql
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample_data, query):
    assert_matches_sql(query(spark, sample_data), REFERENCE_SQL[query], sample_data)


def test_license_phrases_match_reference_sql(spark, sample_data):
    phrases_df = queries.license_report(spark, sample_data).drop("labels", "score")
    assert_matches_sql(phrases_df, sql.LICENSE_PHRASES, sample_data)
