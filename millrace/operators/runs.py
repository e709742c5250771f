"""Utilities for tables that store successive runs, identified by a load number, date or timestamp."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, raise_error, row_number

from millrace.functions.names import as_column
from millrace.functions.times import timestamp_literal
from millrace.operators.columns import select_columns
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

RUN_NO, NEXT_RUN = "_run_no", "_next_run"


def build_run_calendar(df: DataFrame, column: str) -> DataFrame:
    """Return one row per distinct run in ``column``, with its 1-based ``RUN_NO`` and the ``NEXT_RUN``, if any.

    The calendar is materialized so Spark plans joins using its actual size. Null run values raise an error.
    """
    run_col = as_column(column)
    validated_run = coalesce(
        run_col,
        raise_error(f"{column} is null in some rows, which therefore belong to no run"),
    )
    window = Window.orderBy(run_col)
    calendar_cols = row_number().over(window).alias(RUN_NO), lead(run_col).over(
        window
    ).alias(NEXT_RUN)
    return materialize(
        df.select(validated_run.alias(column))
        .distinct()
        .select(run_col, *calendar_cols)
    )


def with_calendar(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Join each row to the calendar entry for its run."""
    return salted_join(df, calendar_df, calendar_df.columns[:1])


def get_latest_runs(df: DataFrame, column: str, count: int) -> list:
    """Return the latest ``count`` distinct values of ``column``, oldest first."""
    run_col = as_column(column)
    return sorted(
        row[0]
        for row in df.select(run_col).distinct().orderBy(run_col.desc()).take(count)
    )


def run_literal(run) -> Column:
    """Convert a run value to a literal column."""
    return timestamp_literal(run) if isinstance(run, datetime) else lit(run)


def iter_runs(df: DataFrame, column: str) -> Iterator[tuple]:
    """Yield ``(run, run_df)`` for each run, oldest first. The data is materialized once, partitioned by run."""
    calendar_df = build_run_calendar(df, column)
    partitioned_df = materialize(
        with_calendar(df, calendar_df.drop(NEXT_RUN)), partition_by=RUN_NO
    )
    for run, run_no, _ in (
        calendar_df.coalesce(1).sortWithinPartitions(RUN_NO).toLocalIterator()
    ):
        yield run, select_columns(
            partitioned_df.filter(col(RUN_NO) == run_no), df.columns
        )
