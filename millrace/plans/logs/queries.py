"""Queries on ``activity_logs``, a table with one row per line of the shop's log files."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import parse_utc_timestamp
from millrace.operators.templates import discover_templates
from millrace.plans.logs.carts import find_abandoned_carts, reconcile_orders
from millrace.plans.logs.feeds import (
    LINE_KEY,
    parse_log_events,
    parse_feed,
    well_formed,
)
from millrace.plans.logs.pages import (
    attribute_purchases,
    find_frequent_pages,
    rank_pages,
)
from millrace.plans.logs.quality import validate_log_files, find_unrecognized_lines
from millrace.sources.tables import load_table
from millrace.storage.scratch import new_scratch_path
from millrace.storage.tables import VersionedTable


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "activity_logs")


def parse_web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the web feed into typed fields, which are null for malformed lines."""
    return parse_feed(_lines(spark, data_dir).select(*LINE_KEY, "message"), "web")


def parse_cart_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cart feed into typed fields, which are null for malformed lines."""
    return parse_feed(_lines(spark, data_dir).select(*LINE_KEY, "message"), "cart")


def parse_purchase_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the purchase feed into typed fields, which are null for malformed lines."""
    return parse_feed(_lines(spark, data_dir).select(*LINE_KEY, "message"), "purchase")


def unify_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all three feeds into one event table with a common action column and a formatted timestamp."""
    return parse_log_events(_lines(spark, data_dir)).selectExpr(
        *LINE_KEY,
        "message",
        "event_time AS timestamp",
        "event_id",
        "user_id",
        "user_action",
        "time_pretty"
    )


def log_feeds_wide_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all well-formed lines into one wide table, with nulls in the columns specific to other feeds."""
    wide_df = well_formed(_lines(spark, data_dir).select(*LINE_KEY, "message")).drop(
        "message", "event_type"
    )
    return wide_df.withColumn(
        "timestamp", parse_utc_timestamp("timestamp")
    ).withColumnRenamed("timestamp", "event_time")


def log_file_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count valid, malformed and duplicate lines per file, and quarantine lines that cannot be parsed into events."""
    quarantine = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "logs"), "quarantined_lines"
    )
    return validate_log_files(_lines(spark, data_dir), quarantine)


def discover_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract templates from unrecognized log lines, each with a pattern that would parse them."""
    return discover_templates(
        find_unrecognized_lines(_lines(spark, data_dir)), "message"
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty carts that were never purchased, with their value."""
    return find_abandoned_carts(_lines(spark, data_dir))


def order_cart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's total with its cart value to detect incorrect charges."""
    return reconcile_orders(_lines(spark, data_dir))


def purchase_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the last page the shopper viewed before it."""
    return attribute_purchases(_lines(spark, data_dir))


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that account for at least 0.5% of all views, with approximate view counts."""
    return find_frequent_pages(_lines(spark, data_dir))


def page_visit_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank: its long-run share of visits in a random walk over the logged links."""
    return rank_pages(_lines(spark, data_dir))
