"""Aggregate trips by day and audit the monthly files. Duplicates, refunds and outliers are all included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    try_divide,
)

from millrace.frames import create_literal_df
from millrace.functions.times import MINUTE, SECOND, elapsed, format_month

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
# The subset of trip file columns used by the daily report.
TRIP_SCHEMA = f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, total_amount double"
METRIC_COLUMNS = [
    "pickup_day",
    "total_amount",
    "total_trips",
    "total_driving_time",
    "average_trip_time",
]
# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def pickup_day() -> Column:
    """Return the pickup date. A trip is attributed to this date even if it ends the next day."""
    return expr(f"date({PICKUP}) AS pickup_day")


def compute_daily_totals(trips: DataFrame) -> DataFrame:
    """Compute sums and counts per pickup day. Each trip's minutes are truncated toward zero before summing."""
    minutes = elapsed(PICKUP, DROPOFF, MINUTE)
    return trips.groupBy(pickup_day()).agg(
        F.sum("total_amount").alias("total_amount"),
        count(PICKUP).alias("total_trips"),
        F.sum(minutes).alias("total_driving_time"),
        count("total_amount").alias("trips_with_amount"),
        count(minutes).alias("trips_with_time"),
    )


def update_daily_totals(
    previous_totals: DataFrame | None, trips: DataFrame
) -> DataFrame:
    """Incrementally update daily totals and averages. ``previous_totals`` is the previous call's result, if any."""
    totals = compute_daily_totals(trips)
    if previous_totals is not None:
        totals = (
            totals.union(previous_totals.select(*totals.columns))
            .groupBy("pickup_day")
            .sum()
            .toDF(*totals.columns)
        )
    return totals.withColumn(
        "average_trip_time", try_divide("total_driving_time", "trips_with_time")
    )


def compute_daily_metrics(trips: DataFrame) -> DataFrame:
    """Compute revenue, trip count and driving minutes per pickup day."""
    return update_daily_totals(None, trips).select(*METRIC_COLUMNS)


def audit_months(trips: DataFrame, months: Sequence[str]) -> DataFrame:
    """Report whether each expected month's file is ``present`` and how many rows fail each data quality check."""
    checks = {
        "row_count": lit(True),
        "outside_month": format_month(expr(f"date({PICKUP})")) != col("file_month"),
        "missing_time": expr(f"{PICKUP} IS NULL OR {DROPOFF} IS NULL"),
        "negative_duration": expr(f"{DROPOFF} < {PICKUP}"),
        "negative_amount": expr("total_amount < 0"),
    }
    counts = trips.groupBy("file_month").agg(
        *(count_if(check).alias(name) for name, check in checks.items())
    )
    expected_months = create_literal_df(
        trips.sparkSession, zip(months), "file_month string"
    )
    audited = expected_months.join(counts, "file_month", "left")
    return audited.selectExpr(
        "file_month", "row_count IS NOT NULL AS present", *checks
    ).fillna(0)


def estimate_duration_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate trip duration quantiles in seconds per pickup zone. Only quantile sketches are shuffled."""
    timed_trips = trips.filter(f"{PICKUP} IS NOT NULL AND {DROPOFF} IS NOT NULL")
    quantiles = percentile_approx(
        elapsed(PICKUP, DROPOFF, SECOND),
        [p / 100 for p in percentiles],
        QUANTILE_ACCURACY,
    )
    return timed_trips.groupBy("pu_location_id").agg(
        count("*").alias("trip_count"),
        *(
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )
