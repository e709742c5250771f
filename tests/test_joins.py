"""Tests for joins, merges and deduplication by key."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from millrace.operators.asof import as_of_join
from millrace.operators.joins import join_with_suffix, audit_overrides, override_from
from millrace.operators.merge import find_new_rows, upsert
from tests.comparing import assert_rows


def test_join_adds_suffix_to_conflicting_columns(table):
    left = table("a int, key int", (1, 7), (2, None))
    right = table("key int, a int, b int", (7, 3, 4), (None, 5, 6))
    joined_df = join_with_suffix(left, right, ["key"])
    assert joined_df.columns == ["a", "key", "a_right", "b"]
    assert_rows(joined_df, [(1, 7, 3, 4)])


def test_non_null_dimension_values_override_fact_values(table):
    facts_df = table(
        "key int, flag boolean, name string",
        (1, False, "own"),
        (2, True, "own"),
        (None, None, "own"),
    )
    dimension_df = table(
        "key int, flag tinyint, name string",
        (1, -2, None),
        (1, None, ""),
        (None, 1, "never"),
    )
    expected = [(1, True, "own"), (1, False, ""), (2, True, "own"), (None, None, "own")]
    assert_rows(override_from(facts_df, dimension_df, ["key"]), expected)


def test_audit_overrides_counts_pairs_without_materializing_join(spark):
    df = spark.range(200_000).selectExpr("1 AS key", "nullif(id % 4, 3) AS value")
    pairs = 50_000**2
    assert_rows(
        audit_overrides(df, df, ["key"]),
        [("value", 3 * pairs, 6 * pairs, 3 * pairs, 3 * pairs, pairs)],
    )


def test_upsert_inserts_updates_and_deletes_idempotently(table):
    target_df = table(
        "key int, value string", (1, "stays"), (2, "old"), (3, "old"), (None, "old")
    )
    incoming_df = table(
        "value string, key int",
        (None, 2),
        ("gone", 3),
        ("new", None),
        ("new", 4),
        ("gone", 5),
    )
    for _ in range(2):
        target_df = upsert(
            target_df, incoming_df, ["key"], deleted=col("value") == "gone"
        )
        assert_rows(target_df, [(1, "stays"), (2, None), (None, "new"), (4, "new")])


def test_find_new_rows_handles_null_and_duplicate_keys(table):
    incoming_df = table("key int", (1,), (2,), (2,), (None,))
    assert_rows(
        find_new_rows(incoming_df, table("key int", (1,), (1,), (None,)), ["key"]),
        [(2,), (2,)],
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_as_of_join_matches_brute_force_search(table, request, crowded):
    if crowded:
        request.getfixturevalue("as_if_huge")
    rng = Random(5)
    times = [
        None,
        *(
            datetime(1970, 1, 1) + timedelta(minutes=20 * step)
            for step in range(-12, 12)
        ),
    ]
    left_rows = [
        (rng.choice("abc") if row_id % 9 else None, rng.choice(times), row_id)
        for row_id in range(150)
    ]
    right_rows = [
        (rng.choice(["a", "b", None]), rng.choice(times), rng.randrange(4))
        for _ in range(40)
    ]

    def find_latest_match(key, time):
        candidates = [
            (ts, value)
            for k, ts, value in right_rows
            if key and time and ts and k == key and ts <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = as_of_join(
        table("key string, at timestamp_ntz, number int", *left_rows),
        table("key string, marked_at timestamp_ntz, value int", *right_rows),
        ["key"],
        "at",
        "marked_at",
    )
    assert_rows(joined_df, [(*row, *find_latest_match(*row[:2])) for row in left_rows])
