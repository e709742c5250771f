"""Jobs that process the year's monthly trip files, stored under ``<trips_dir>/file_month=<yyyy-MM>``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from millrace.plans.trips.demand import join_weather
from millrace.plans.trips.metrics import (
    TRIP_SCHEMA,
    audit_months,
    compute_daily_metrics,
)
from millrace.plans.trips.weather import convert_to_report_units, latest_days
from millrace.sinks.catalog import replace_catalog_table
from millrace.sinks.fanout import write_together
from millrace.sinks.files import export
from millrace.sources.files import list_completed_months, read_files, read_monthly_files
from millrace.storage.tables import VersionedTable

METRICS_TABLE = "daily_trip_metrics"
WEATHER_TABLE = "daily_weather"
REPORT_TABLE = "trip_metrics_with_weather"


def audit_trip_files(
    spark: SparkSession, *, trips_dir: str, run_date: date
) -> DataFrame:
    """Report missing files and data quality failure counts for each completed month of the year."""
    months = list_completed_months(run_date)
    return audit_months(
        read_monthly_files(spark, trips_dir, months, TRIP_SCHEMA), months
    )


def publish_trip_report(
    spark: SparkSession,
    *,
    trips_dir: str,
    weather_payloads: DataFrame,
    run_time: datetime,
    tables_dir: str,
    export_dir: str,
    namespace: str,
) -> DataFrame:
    """Aggregate the year's completed months by day, join the latest weather, and publish the report.

    The report is exported as CSV in descending date order and replaces a catalog table. Missing months
    are skipped, and in January the report is empty. Returns the data read back from the export.
    """
    trips = read_monthly_files(
        spark, trips_dir, list_completed_months(run_time.date()), TRIP_SCHEMA
    )
    weather = convert_to_report_units(latest_days(weather_payloads, run_time.date()))
    published_tables = write_together(
        spark,
        lambda: VersionedTable(spark, tables_dir, METRICS_TABLE).publish(
            compute_daily_metrics(trips)
        ),
        lambda: VersionedTable(spark, tables_dir, WEATHER_TABLE).publish(weather),
    )
    report = join_weather(*published_tables).orderBy(desc_nulls_first("pickup_day"))
    path, _ = write_together(
        spark,
        lambda: export(report, export_dir, REPORT_TABLE, "csv", run_time),
        lambda: replace_catalog_table(
            report, f"{namespace}.{REPORT_TABLE}", export_dir, run_time
        ),
    )
    # No field contains a newline, so use Spark's built-in reader, which preserves the date order.
    return read_files(spark, path, "csv", report.schema, multiLine=False)
