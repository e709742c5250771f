"""Test joining decisions back to their source rows, with and without broadcast joins."""

import pytest
from pyspark.sql.functions import col

from millrace.llm.rows import rows_with, rows_without, with_decisions
from millrace.operators import bloom
from tests.comparing import assert_rows
from tests.plans import count_shuffled_rows


@pytest.mark.parametrize("join_back", [rows_with, rows_without, with_decisions])
def test_shuffles_only_documents_with_a_decision(spark, nothing_broadcast, join_back):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "string(id) AS text")
    assert (
        0 < count_shuffled_rows(join_back(docs, col("doc_id"), spark.range(20))) < 200
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_joins_are_exact_with_saturated_bloom_filter_and_mixed_key_types(
    table, monkeypatch, request, is_broadcast
):
    if not is_broadcast:
        request.getfixturevalue("nothing_broadcast")
    monkeypatch.setattr(bloom, "FILTER_WORDS", 1)
    rows = [(doc_id, "x", "y") for doc_id in (None, 3, 4, *range(90))]
    ids = range(0, 90, 3)
    docs = table("doc_id bigint, listed string, _bits string", *rows)
    key = col("doc_id")
    decisions = table(
        "doc_id int, score int", (None, 0), *((doc_id, -doc_id) for doc_id in ids)
    )
    assert_rows(
        rows_with(docs, key, decisions.select("doc_id")),
        [row for row in rows if row[0] in ids],
    )
    assert_rows(
        rows_without(docs, key, decisions.select("doc_id")),
        [row for row in rows if row[0] not in ids],
    )
    assert_rows(
        with_decisions(docs, key, decisions),
        [(*row, -row[0] if row[0] in ids else None) for row in rows],
    )
