"""Queries on ``event_history``, the shop events appended by previous log ingestion runs."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.functions.times import EPOCH, timestamp_literal
from millrace.operators.columns import union_by_name
from millrace.operators.ordering import FILE_GROUP, sort_for_write, number_stored_rows
from millrace.operators.profile import with_provenance
from millrace.operators.runs import get_latest_runs
from millrace.operators.sketches import rolling_distinct
from millrace.plans.logs.feeds import (
    EVENT_COLUMNS,
    filter_feed_lines,
    parse_log_events,
    well_formed,
)
from millrace.plans.shoppers.purchase_model import score_sessions
from millrace.plans.shoppers.segments import segment_shoppers
from millrace.sources.files import read_files
from millrace.sources.tables import load_table
from millrace.storage.scratch import materialize, new_scratch_path
from millrace.storage.tables import INITIAL_BATCH_ID


def _load_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "event_history")


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_event_history(spark, data_dir).select(*EVENT_COLUMNS)


def session_purchase_model(
    spark: SparkSession, data_dir: str, train_before: datetime = datetime(2024, 12, 18)
) -> DataFrame:
    """Train on the first events of sessions before ``train_before`` and predict purchase probability for the rest."""
    return score_sessions(_load_events(spark, data_dir), train_before)


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into four segments by activity level and cart and purchase behavior."""
    return segment_shoppers(_load_events(spark, data_dir))


def approx_daily_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per day and over the rolling seven-day window ending on that day."""
    events = _load_events(spark, data_dir).filter(
        "user_id IS NOT NULL AND event_time IS NOT NULL"
    )
    estimates = rolling_distinct(events, expr("date(event_time)"), "user_id", days=7)
    return estimates.toDF("event_day", "event_count", "shoppers", "shoppers_7d")


def user_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each user ID to a stable signed 64-bit key, for systems that require numeric keys."""
    users = (
        _load_events(spark, data_dir)
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .count()
    )
    return users.selectExpr(
        "user_id", "xxhash64(user_id) AS user_id_hash", "count AS event_count"
    )


def row_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a stable row ID and the source name to every event for lineage tracking."""
    return with_provenance(
        _load_event_history(spark, data_dir),
        ["event_id", "event_time", "loaded_at"],
        "event_history",
    )
