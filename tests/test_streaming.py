"""Tests that streaming jobs match batch results after a failed micro-batch, a restart and a run with no new data."""

import os
from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.operators.runs import run_literal
from millrace.plans.claims.sql import ENRICH_CLAIMS
from millrace.plans.customers.sql import CUSTOMER_CHANGE_BACKFILL
from millrace.plans.logs.sql import PARSED_LINE_CTES
from millrace.plans.shoppers.sql import build_session_ctes
from millrace.plans.trips.sql import DAILY_TRIP_METRICS
from millrace.sources.tables import load_table
from millrace.storage import tables
from millrace.storage.tables import HistoryTable, VersionedTable
from millrace.streaming import claims, customers, events, trips
from tests.brute_force import deduplicate_claims, read_rows
from tests.comparing import assert_matches_sql, assert_rows
from tests.odd_tables import make_log_line

AFTER_APPEND = (HistoryTable, "append")
AFTER_PUBLISH = (VersionedTable, "publish")
LOGGED_EVENT_SELECT_LIST = (
    "event_id, event_time, user_id, user_action, file_name, line_no"
)


@pytest.fixture
def tables_dir(tmp_path) -> str:
    return str(tmp_path / "tables")


@pytest.fixture
def stream_through(spark, odd_data, tmp_path, stop_once):
    """Stream a table through a job in two micro-batches. The second fails after a write and is replayed."""

    def run(
        table_name: str,
        split_col: str,
        job: Callable[[DataFrame], DataFrame],
        fail_at=AFTER_APPEND,
    ) -> DataFrame:
        df = load_table(spark, odd_data, table_name)
        input_dir = str(tmp_path / "inbox")
        split_values = sorted(
            {row[split_col] for row in read_rows(odd_data, table_name)}
        )
        in_first_batch = col(split_col) < run_literal(
            split_values[len(split_values) // 2]
        )
        df.filter(in_first_batch).write.parquet(input_dir)
        stream = spark.readStream.schema(df.schema).parquet(input_dir)
        job(stream)
        df.filter(~in_first_batch).write.parquet(input_dir, mode="append")
        stop_once(*fail_at)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(stream)
        job(stream)
        return job(stream)

    return run


def test_log_files_are_ingested_exactly_once_including_late_arrivals(
    spark, tmp_path, tables_dir
):
    (log_dir := tmp_path / "logs").mkdir()

    def run(*new_files: tuple[str, int]) -> DataFrame:
        for file_name, year in new_files:
            (log_dir / file_name).write_text(
                make_log_line("web", "2025-01-01T00:00:00Z", 1) + "\n\n"
            )
            os.utime(log_dir / file_name, (0, datetime(year, 6, 1).timestamp()))
        cutoff = datetime(2025, 1, 1)
        return events.ingest_log_files(
            spark, log_dir=str(log_dir), tables_dir=tables_dir, modified_after=cutoff
        )

    assert run().isEmpty()
    run(("web_a.log.1", 2026))
    run(("cart_a.log.1", 2025), ("web_a.log.0", 2024), ("audit_a.log.1", 2026))
    assert_rows(
        events.describe_ingested_files(run()),
        [("web_a.log.1", "web", 2, 1), ("cart_a.log.1", "cart", 2, 0)],
    )


def test_event_history_includes_existing_and_streamed_events(
    spark, odd_data, tables_dir, stream_through
):
    existing_df = load_table(spark, odd_data, "event_history").drop("loaded_at")

    def job(stream):
        return events.append_event_history(
            spark, line_stream=stream, tables_dir=tables_dir, earlier_events=existing_df
        )

    df = stream_through("activity_logs", "line_no", job)
    union_sql = "FROM event_history UNION ALL BY NAME FROM parsed"
    assert_matches_sql(
        df,
        f"WITH {PARSED_LINE_CTES} SELECT {LOGGED_EVENT_SELECT_LIST} FROM ({union_sql})",
        odd_data,
    )


def test_event_deduplication_keeps_first_occurrence(
    spark, odd_data, tables_dir, stream_through
):
    def job(stream):
        return events.deduplicate_event_stream(
            spark, line_stream=stream, tables_dir=tables_dir
        )

    deduplicated_df = stream_through("activity_logs", "file_modified", job)
    is_first = "row_number() OVER (PARTITION BY event_id ORDER BY file_modified, file_name, line_no) = 1"
    expected_sql = f"WITH {PARSED_LINE_CTES} SELECT {LOGGED_EVENT_SELECT_LIST} FROM well_formed QUALIFY {is_first}"
    assert_matches_sql(deduplicated_df, expected_sql, odd_data)


@pytest.mark.parametrize("stop", [AFTER_APPEND])
def test_sessions_with_late_events(
    spark, odd_data, tables_dir, stream_through, stop, monkeypatch
):
    monkeypatch.setattr(tables, "TIER_PARTS", 2)

    def job(stream):
        return events.maintain_sessions(
            spark, event_stream=stream, tables_dir=tables_dir
        )

    expected_sql = f"""
        WITH {build_session_ctes("event_history")}
        SELECT user_id, session_seq, session_start, session_end, first_purchase_at, COLUMNS('^count_of_') FROM measured
    """
    assert_matches_sql(
        stream_through("event_history", "loaded_at", job, stop), expected_sql, odd_data
    )


def test_claim_mail_ingestion_handles_day_split_across_batches(
    spark, odd_data, tables_dir, stream_through
):
    def job(stream):
        return claims.ingest_claim_mail(
            spark, mail_stream=stream, tables_dir=tables_dir
        )

    unread_mail = [
        mail for mail in read_rows(odd_data, "claim_mails") if not mail["seen"]
    ]
    expected = deduplicate_claims(unread_mail, lambda file: file.received_at.date())
    assert_rows(
        stream_through("claim_mails", "received_at", job), map(dict.values, expected)
    )


def test_existing_claims_are_enriched_with_latest_policies(
    spark, odd_data, tables_dir, stream_through
):
    policies_df = load_table(spark, odd_data, "policy_dim")
    policy_snapshots = iter([policies_df.limit(0)])

    def job(stream):
        return claims.refresh_enriched_claims(
            spark,
            claim_stream=stream,
            read_policies=lambda: next(policy_snapshots, policies_df),
            tables_dir=tables_dir,
        )

    assert_matches_sql(
        stream_through("claim_history", "date_loaded", job), ENRICH_CLAIMS, odd_data
    )


@pytest.mark.parametrize("stop", [AFTER_APPEND, AFTER_PUBLISH])
def test_change_feed_matches_batch_backfill(
    spark, odd_data, tables_dir, stream_through, stop
):
    def job(stream):
        return customers.append_change_feed(
            spark, snapshot_stream=stream, tables_dir=tables_dir
        )

    assert_matches_sql(
        stream_through("customer_snapshots", "taken_at", job, stop),
        CUSTOMER_CHANGE_BACKFILL,
        odd_data,
    )


def test_change_feed_rejects_snapshot_split_across_batches(
    spark, table, tmp_path, tables_dir
):
    input_dir = str(tmp_path / "inbox")
    snapshot_df = table(
        "seq int, age int, taken_at timestamp_ntz", (1, 1, datetime(2025, 1, 1))
    )
    for _ in range(2):
        snapshot_df.write.parquet(input_dir, mode="append")
    stream = (
        spark.readStream.schema(snapshot_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    with pytest.raises(StreamingQueryException, match="late or in parts"):
        customers.append_change_feed(
            spark, snapshot_stream=stream, tables_dir=tables_dir
        )


def test_change_feed_handles_added_source_column(spark, table, tmp_path, tables_dir):
    input_dir = str(tmp_path / "inbox")
    days = [datetime(2025, 1, 1), datetime(2025, 1, 2)]
    schema = "seq int, taken_at timestamp_ntz, age int"
    for snapshot_df in (
        table(schema, (1, days[0], 30)),
        table(f"{schema}, zip string", (1, days[1], 30, "007")),
    ):
        snapshot_df.write.parquet(input_dir, mode="append")
        stream = spark.readStream.schema(snapshot_df.schema).parquet(input_dir)
        changes_df = customers.append_change_feed(
            spark, snapshot_stream=stream, tables_dir=tables_dir
        )
    assert_rows(
        changes_df,
        [(1, 30, None, "INSERT", days[0]), (1, 30, "007", "UPDATE", days[1])],
    )


def test_daily_trip_metrics(spark, odd_data, tables_dir, stream_through):
    def job(stream):
        return trips.maintain_daily_metrics(
            spark, trip_stream=stream, tables_dir=tables_dir
        )

    assert_matches_sql(
        stream_through("taxi_trips", "file_month", job, AFTER_PUBLISH),
        DAILY_TRIP_METRICS,
        odd_data,
    )
