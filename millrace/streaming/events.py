"""Streaming jobs for log lines and shop events."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, when

from millrace.frames import create_empty_df
from millrace.operators.columns import conform_to_schema
from millrace.operators.grok import matches
from millrace.operators.sessions import (
    activity_slots,
    greatest,
    merge_slots,
    sessions_from_slots,
    summarize_sessions,
)
from millrace.plans.logs.feeds import (
    EVENT_COLUMNS,
    FEED_FILES,
    FEED_PATTERNS,
    LINE_KEY,
    deduplicate_events,
    parse_log_events,
)
from millrace.plans.shoppers.sessions import SESSION_MEASURES, SHOPPING
from millrace.sources.logs import stream_log_lines
from millrace.storage.bucketed import KEY_HASH, BucketedTable
from millrace.storage.keyed import KeyedTable
from millrace.storage.scratch import materialize
from millrace.storage.tables import BATCH_COLUMN, HistoryTable
from millrace.streaming.batches import append_batches, run_batches

LOGGED_EVENT_COLUMNS = [*EVENT_COLUMNS, *LINE_KEY]


def ingest_log_files(
    spark: SparkSession,
    *,
    log_dir: str,
    tables_dir: str,
    modified_after: datetime | None = None
) -> DataFrame:
    """Ingest every line of each new file in ``log_dir`` exactly once, adding a ``well_formed`` flag."""
    pattern_checks = (
        when(col("feed") == feed, matches("message", pattern))
        for feed, pattern in FEED_PATTERNS.items()
    )
    lines_df = stream_log_lines(spark, log_dir, FEED_FILES, modified_after).withColumn(
        "well_formed", coalesce(*pattern_checks)
    )
    table = HistoryTable(spark, tables_dir, "log_lines")
    append_batches(lines_df, table)
    return table.read() or create_empty_df(spark, lines_df.schema)


def describe_ingested_files(lines_df: DataFrame) -> DataFrame:
    """Count the total and well-formed lines of each file stored by ``ingest_log_files``."""
    by_file = lines_df.groupBy("file_name", "feed")
    return by_file.agg(
        count("*").alias("line_count"),
        count_if("well_formed").alias("well_formed_count"),
    )


def append_event_history(
    spark: SparkSession,
    *,
    line_stream: DataFrame,
    tables_dir: str,
    earlier_events: DataFrame | None = None
) -> DataFrame:
    """Append one event per incoming line to a history table, optionally seeded with ``earlier_events``."""
    events_df = parse_log_events(line_stream).select(*LOGGED_EVENT_COLUMNS)
    history = HistoryTable(spark, tables_dir, "event_history")
    if earlier_events is not None:
        history.open_with(conform_to_schema(earlier_events, events_df.schema))
    append_batches(events_df, history)
    return history.read() or create_empty_df(spark, events_df.schema)


def deduplicate_event_stream(
    spark: SparkSession, *, line_stream: DataFrame, tables_dir: str
) -> DataFrame:
    """Store the first line for each event and drop duplicates, no matter how late they arrive.

    The output table tracks the IDs seen so far, which avoids a second copy in an unbounded state
    store. It is bucketed by event ID, so a batch does not shuffle stored rows.
    """
    table = BucketedTable(spark, tables_dir, "unique_events", ["event_id"])

    def deduplicate_batch(lines_df: DataFrame) -> DataFrame:
        return deduplicate_events(lines_df).select(*LOGGED_EVENT_COLUMNS)

    def find_new_events(lines_df: DataFrame) -> DataFrame:
        return table.lacking(materialize(deduplicate_batch(lines_df)))

    append_batches(line_stream, table, find_new_events)
    return table.read() or deduplicate_batch(create_empty_df(spark, line_stream.schema))


def maintain_sessions(
    spark: SparkSession, *, event_stream: DataFrame, tables_dir: str
) -> DataFrame:
    """Incrementally update the session table, extending and merging sessions as late events arrive.

    Events are read once and stored only as activity slots, bucketed by user. Each batch reads
    the buckets of its own users, then recomputes and upserts only those users' sessions.
    """
    slots = BucketedTable(spark, tables_dir, "activity_slots", ["user_id"])
    sessions = KeyedTable(spark, tables_dir, "sessions", ["user_id"])
    session_rule = replace(SHOPPING, bucketed_by=(KEY_HASH,))

    def upsert_sessions(events_df: DataFrame, batch_id: int) -> None:
        new_slots_df = slots.append(
            activity_slots(events_df, SHOPPING, SESSION_MEASURES), batch_id
        )
        user_slots_df = merge_slots(
            slots.like(new_slots_df), session_rule, SESSION_MEASURES
        )
        sessions.upsert(
            sessions_from_slots(user_slots_df, session_rule, SESSION_MEASURES), batch_id
        )
        slots.merge_tiers(
            lambda df: merge_slots(
                df,
                session_rule,
                {**SESSION_MEASURES, BATCH_COLUMN: greatest(BATCH_COLUMN)},
            )
        )

    run_batches(
        event_stream.select(*EVENT_COLUMNS), sessions.history.root, upsert_sessions
    )
    return sessions.current() or summarize_sessions(
        create_empty_df(spark, event_stream.schema), SHOPPING, SESSION_MEASURES
    )
