"""End-to-end tests for batch jobs across multiple runs, including failures and retries."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from millrace.plans.logs import queries as log_queries
from millrace.plans.logs.sql import PARSED_LINE_CTES
from millrace.plans.trips.jobs import audit_trip_files, publish_trip_report
from millrace.plans.trips.metrics import TRIP_SCHEMA
from millrace.storage.tables import VersionedTable
from tests.comparing import assert_matches_sql, assert_rows

DAYS = [datetime(2025, 7, day, 6) for day in (1, 2, 3)]


@pytest.fixture
def tables_dir(tmp_path) -> str:
    return str(tmp_path / "tables")


@pytest.fixture
def folders(tmp_path, tables_dir) -> dict[str, str]:
    return {"tables_dir": tables_dir, "export_dir": str(tmp_path / "exports")}


def test_invalid_log_lines_are_quarantined(spark, odd_data, tables_dir):
    log_queries.log_file_quality(spark, odd_data, tables_dir)
    expected_sql = f"""
        WITH {PARSED_LINE_CTES}
        SELECT file_name, line_no, IF(event_id IS NULL, 'malformed', 'bad_time') AS reason, message
        FROM parsed WHERE event_time IS NULL
    """
    assert_matches_sql(
        VersionedTable(spark, tables_dir, "quarantined_lines").latest(),
        expected_sql,
        odd_data,
    )


def test_trip_report_includes_only_completed_months(
    spark, table, namespace, tmp_path, folders
):
    trips_dir = str(tmp_path / "trips")
    jan_end = datetime(2025, 1, 31, 23, 59)
    table(
        f"file_month string, {TRIP_SCHEMA}",
        ("2025-01", jan_end, jan_end + timedelta(seconds=179), 10.0),
        ("2025-03", jan_end + timedelta(1), jan_end, -1.0),
    ).write.parquet(trips_dir, partitionBy="file_month")
    payload = '{"daily": {"time": ["2025-01-31"], "sunshine_duration": [%s]}}'
    weather_df = table(
        "fetched_at timestamp_ntz, payload string",
        (jan_end, payload % 1234.56),
        (DAYS[0], payload % 0),
    )
    locations = {"trips_dir": trips_dir, "namespace": namespace, **folders}
    run_report = partial(
        publish_trip_report, spark, weather_payloads=weather_df, **locations
    )

    january_df = run_report(run_time=jan_end)
    april_df = run_report(run_time=datetime(2025, 4, 1))
    assert january_df.isEmpty() and january_df.dtypes == april_df.dtypes
    expected = [
        (date(2025, 2, 1), -1.0, 1, -1440, -1440.0, None, None, None, None, None),
        (date(2025, 1, 31), 10.0, 1, 2, 2.0, "2025-01-31", None, None, None, 0.343),
    ]
    assert list(map(tuple, april_df.collect())) == expected
    assert_rows(spark.table(f"{namespace}.trip_metrics_with_weather"), expected)
    audit = [
        ("2025-01", True, 1, 0, 0, 0, 0),
        ("2025-02", False, 0, 0, 0, 0, 0),
        ("2025-03", True, 1, 1, 0, 1, 1),
    ]
    assert_rows(
        audit_trip_files(spark, trips_dir=trips_dir, run_date=date(2025, 4, 1)), audit
    )
