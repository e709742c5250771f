"""Test digest-based diffs against a full row comparison."""

import pytest
from pyspark.sql.functions import expr, lit

from millrace.operators import digests
from millrace.operators.digests import (
    changed_keys,
    diff_by_digests,
    key_ranges,
    range_digests,
)
from millrace.plans.customers.sql import CUSTOMER_CHANGE_BACKFILL
from millrace.storage.scratch import materialize
from tests.comparing import assert_rows
from tests.plans import count_shuffled_rows


def test_shuffles_only_rows_in_changed_ranges(spark, monkeypatch, as_if_huge):
    def materialize_spy(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df)

    old_df = spark.range(-50_000, 50_000).selectExpr("id", "string(id) AS value")
    new_df = old_df.filter("id != -1").withColumn(
        "value", expr("IF(id = 7, NULL, value)")
    )
    ranges, shuffle_counts = key_ranges("id", 500), []
    stored_digests = diff_by_digests(None, old_df, ["id"], ranges).digests
    monkeypatch.setattr(digests, "materialize", materialize_spy)
    diff = diff_by_digests(old_df, new_df, ["id"], ranges, stored_digests)
    assert_rows(
        materialize_spy(diff.changes), [(-1, "-1", "DELETE"), (7, None, "UPDATE")]
    )
    assert_rows(
        diff.digests.filter("changed").select("range_no", "row_count"),
        [(-1, 499), (0, 500)],
    )
    assert sum(shuffle_counts) < 10_000


def test_excludes_ranges_unchanged_across_snapshots(spark):
    df = spark.range(300).selectExpr(
        "id % 100 AS key", "id div 100 AS run", "IF(id = 115, 'new', 'old') AS value"
    )
    changed_df = digests.filter_changed_ranges(
        df.filter("run < 2 OR key < 90"), "run", key_ranges("key", 10)
    )
    assert_rows(changed_df.groupBy(expr("key div 10")).count(), [(1, 30), (9, 20)])


def test_digests_ignore_column_order_but_detect_duplicates(table):
    df = table("key int, a string", (1, "x"), (2, "x"), (None, "x"))
    assert_rows(
        range_digests(df.select("a", "key"), lit(0)),
        range_digests(df, lit(0)).collect(),
    )
    assert_rows(
        changed_keys(df, df.union(df.filter("key IS DISTINCT FROM 1")), ["key"]), [(2,)]
    )


def test_changed_groups_returns_full_groups_and_compares_only_changed_ranges(
    spark, table, monkeypatch
):
    def changed_keys_spy(old_df, new_df, keys):
        compared_counts[keys[0]] = old_df.count()
        return changed_keys(old_df, new_df, keys)

    compared_counts = {}
    monkeypatch.setattr(digests, "changed_keys", changed_keys_spy)
    old_df = spark.range(1_000).selectExpr("id AS key", "'x' AS value")
    new_df = old_df.filter("key != 5").union(
        table("key bigint, value string", (17, "x"), (2_000, "y"), (None, "y"))
    )
    before, after = digests.split_old_and_new(
        digests.changed_groups(old_df, new_df, ["key"], key_ranges("key", 10))
    )
    assert_rows(before, [(5, "x"), (17, "x")])
    assert_rows(after, [(17, "x"), (17, "x"), (2_000, "y")])
    assert compared_counts["key"] == 20
