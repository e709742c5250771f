"""Streaming aggregation of daily trip metrics."""

from pyspark.sql import DataFrame, SparkSession

from millrace.frames import as_schema, create_empty_df
from millrace.plans.trips.metrics import (
    METRIC_COLUMNS,
    TRIP_SCHEMA,
    update_daily_totals,
)
from millrace.storage.tables import VersionedTable
from millrace.streaming.batches import run_batches


def maintain_daily_metrics(
    spark: SparkSession, *, trip_stream: DataFrame, tables_dir: str
) -> DataFrame:
    """Incrementally update daily trip metrics. A trip counts toward its own day no matter how late it arrives.

    The table stores one row of running sums and counts per day, and each batch adds to them.
    Previously processed trips are never reread.
    """
    table = VersionedTable(spark, tables_dir, "running_trip_metrics")
    projected_stream = trip_stream.select(*as_schema(TRIP_SCHEMA).names)
    run_batches(
        projected_stream,
        table.root,
        lambda trips_df, batch_id: table.publish(
            update_daily_totals(table.before(batch_id), trips_df), batch_id
        ),
    )
    return (
        table.latest() or update_daily_totals(None, create_empty_df(spark, TRIP_SCHEMA))
    ).select(*METRIC_COLUMNS)
