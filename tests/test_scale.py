"""Scalability tests for balanced tasks, minimal shuffles, scan pruning and safe retries."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, format_string, lit

from millrace.cli import discover_commands
from millrace.operators import bloom
from millrace.operators.asof import as_of_join
from millrace.operators.bloom import BloomFilter
from millrace.operators.merge import (
    find_new_rows,
    filter_by_keys,
    filter_by_incoming_keys,
)
from millrace.operators.ordering import with_preceding_max, running_total
from millrace.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    two_sided_salted_join,
    salted_join,
)
from millrace.plans.logs.carts import reconcile_orders
from millrace.storage.scratch import materialize
from tests.comparing import assert_rows
from tests.odd_tables import make_log_line
from tests.plans import (
    measure_largest_task_share,
    get_physical_plan,
    count_shuffled_rows,
)

ROW_COUNT = 12_000


@pytest.fixture(params=["one busy user", "copies of one event"])
def skewed_events(spark, request) -> DataFrame:
    """Return a week of events in which a third belong to one user or are duplicates of one event."""
    offset_expr = (
        "id * 50" if request.param == "one busy user" else "IF(id % 3 = 0, 0, id * 50)"
    )
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "'e' AS event_id",
        f"timestampadd(SECOND, {offset_expr}, TIMESTAMP_NTZ '2025-01-01') AS event_time",
        "IF(id % 3 = 0, 'guest', string(id % 500)) AS user_id",
        "'web' AS user_action",
    )


def test_filter_by_keys_limits_shuffle_above_broadcast_threshold(
    spark, configure, monkeypatch
):
    # Use a small Bloom filter to force many false positives.
    monkeypatch.setattr(bloom, "FILTER_WORDS", 8)
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    stored_df = spark.range(50_000).selectExpr("nullif(id div 10, 0) AS key", "id")
    keys_df = materialize(spark.range(100, 6_000).toDF("key"))
    matched_df = filter_by_keys(stored_df, keys_df, ["key"])
    assert count_shuffled_rows(matched_df) < 500
    assert_rows(matched_df, stored_df.filter("key >= 100").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_balances_tasks_and_matches_unsalted_join(spark, as_if_huge, how):
    left_df = spark.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    right_df = spark.range(ROW_COUNT).selectExpr(
        "nullif(id div 2, 1) AS key", "id AS value"
    )
    joined_df = salted_join(left_df, right_df, ["key"], how)
    assert measure_largest_task_share(joined_df) < 0.2
    assert_rows(joined_df, left_df.join(right_df, "key", how).collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_two_sided_salted_join_balances_skewed_dimension_key(spark, as_if_huge, how):
    left_df = spark.range(ROW_COUNT).selectExpr("nullif(id, 0) AS key", "id")
    right_df = spark.range(ROW_COUNT).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id AS value"
    )
    joined_df = two_sided_salted_join(left_df, right_df, ["key"], how)
    assert measure_largest_task_share(joined_df) < 0.2
    assert_rows(joined_df, left_df.join(right_df, "key", how).collect())


def test_full_outer_join_is_correct_without_salting(spark, as_if_huge):
    left_df = spark.range(50).selectExpr("7L AS key")
    right_df = spark.range(6, 9).toDF("key")
    assert_rows(
        two_sided_salted_join(left_df, right_df, ["key"], "full"),
        [(6,), (8,), *[(7,)] * 50],
    )


def test_salted_join_matches_keys_of_different_types(spark, table, as_if_huge):
    left_df = spark.range(50).selectExpr("7L AS key")
    assert salted_join(left_df, table("key int", (7,)), ["key"]).count() == 50


def test_preceding_max_carries_across_ranges_of_skewed_keys(spark, as_if_huge):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 400 END AS key",
        "id",
        "IF(id % 700 < 3, id, NULL) AS value",
    )
    skewed_keys = find_skewed_keys(df, ["key"])
    assert len(skewed_keys.pieces) == 2
    expected_df = with_preceding_max(
        df, SkewedKeys(["key"], {}), ["id"], "value", "latest"
    )
    assert_rows(
        with_preceding_max(df, skewed_keys, ["id"], "value", "latest"),
        expected_df.collect(),
    )


def test_running_total_carries_across_ranges_of_skewed_key(spark, as_if_huge):
    df = spark.range(900).selectExpr("IF(id % 3 = 0, NULL, id % 50) AS key", "id")
    totals_df = running_total(df, ["key"], ["id"], total=col("id"))
    assert measure_largest_task_share(totals_df) < 0.25
    assert_rows(
        totals_df,
        df.selectExpr("*", "sum(id) OVER (PARTITION BY key ORDER BY id)").collect(),
    )


def test_as_of_join_spreads_duplicates_from_one_partition_across_tasks(
    spark, as_if_huge
):
    df = spark.range(0, ROW_COUNT, 1, 1).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "5 AS at"
    )
    joined_df = as_of_join(
        df, df.selectExpr("key", "at AS seen", "key AS page"), ["key"], "at", "seen"
    )
    assert measure_largest_task_share(joined_df) < 0.2
    assert_rows(joined_df, [(key, 5, 5, key) for key, _ in df.collect()])


def test_reconcile_orders_splits_skewed_cart_across_tasks(spark, as_if_huge, configure):
    aqe_conf = {
        "skewJoin.enabled": "true",
        "skewJoin.skewedPartitionFactor": "2",
        "advisoryPartitionSizeInBytes": "1k",
    }
    aqe_conf["skewJoin.skewedPartitionThresholdInBytes"] = "1k"
    configure({f"spark.sql.adaptive.{name}": value for name, value in aqe_conf.items()})

    def make_logs(feed: str) -> DataFrame:
        template = make_log_line(
            feed, "2025-01-01T00:00:00Z", 1, cart_id="%1$d", order_id="%2$d"
        )
        message = format_string(template, expr("IF(id % 3 = 0, 0, id)"), "id").alias(
            "message"
        )
        df = spark.range(0, ROW_COUNT, 1, 2).select(message, col("id").alias("line_no"))
        return df.withColumns(
            {"file_name": lit(f"{feed}_a.log.1"), "file_modified": lit(0)}
        )

    assert (
        measure_largest_task_share(
            reconcile_orders(make_logs("cart").union(make_logs("purchase")))
        )
        < 0.2
    )


def test_single_row_batch_does_not_shuffle_stored_table(spark, table, as_if_huge):
    stored_df = spark.range(ROW_COUNT).toDF("key")
    batch_df = table("key bigint", (7,))
    assert (
        0
        < count_shuffled_rows(filter_by_incoming_keys(stored_df, batch_df, ["key"]))
        < 10
    )
    assert 0 < count_shuffled_rows(find_new_rows(batch_df, stored_df, ["key"])) < 10


def test_undersized_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", 4)
    df = spark.range(1000).selectExpr(
        "nullif(id, 0) AS key", "1 AS _word", "2 AS _bits"
    )
    inserted_df = df.filter("key IS NULL OR key < 80")
    bloom_filter = BloomFilter.of(inserted_df, ["key"])
    positives = bloom_filter.possible(df, ["key"]).collect()
    negatives = bloom_filter.impossible(df, ["key"]).collect()
    assert set(inserted_df.collect()) < set(positives) and len(negatives) > 500
    assert_rows(df, positives + negatives)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_cart_logs", 0),
        ("log_feeds_wide_union", 0),
        ("daily_trip_metrics", 1),
    ],
)
def test_plans_avoid_unnecessary_shuffles(spark, sample_data, name, shuffles):
    plan = get_physical_plan(discover_commands()[name](spark, sample_data))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_log_lines_are_scanned_and_parsed_once(spark, sample_data):
    plan = get_physical_plan(
        discover_commands()["unify_log_events"](spark, sample_data).filter(
            "user_id = '7' AND timestamp IS NOT NULL"
        )
    )
    assert plan.count("FileScan") == 1
    assert plan.count("regexp_replace") == len(["web", "cart", "purchase"])
