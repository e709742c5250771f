"""Analyze trip demand by weather. Trips are aggregated by day before the weather join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from millrace.functions.times import format_month
from millrace.operators.regression import linear_fit
from millrace.plans.trips.metrics import PICKUP, compute_daily_totals, pickup_day
from millrace.plans.trips.weather import MEASURES
from millrace.storage.scratch import materialize

BAND_DEGREES = 5


def join_weather(daily_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join weather on ``pickup_day``, leaving nulls for days without weather data."""
    return daily_trips.join(
        weather.withColumnRenamed("date", "pickup_day").drop("fetched_at"),
        "pickup_day",
        "left",
    )


def aggregate_demand_by_weather(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trips per day and mean trip amount and duration, grouped by wet/dry day and temperature band."""
    daily_totals = compute_daily_totals(trips.filter(f"{PICKUP} IS NOT NULL"))
    by_band = join_weather(daily_totals, weather).groupBy(
        expr("precipitation_hours > 0 AS is_wet"),
        expr(
            f"int(floor(temperature_2m_mean / {BAND_DEGREES}) * {BAND_DEGREES}) AS temperature_band"
        ),
    )
    return by_band.agg(
        expr("count(*) AS day_count"),
        expr("sum(total_trips) AS trip_count"),
        expr("avg(total_trips) AS trips_per_day"),
        expr("try_divide(sum(total_amount), sum(trips_with_amount)) AS mean_amount"),
        expr(
            "try_divide(sum(total_driving_time), sum(trips_with_time)) AS mean_trip_minutes"
        ),
    )


def predict_demand(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return actual and predicted daily trip counts, using linear regression on weather and a weekend flag.

    Months without a source file are excluded, since their only trips are a few out-of-month records in other files.
    """
    counts = materialize(trips.groupBy("file_month", pickup_day()).count())
    covered_months = counts.select(col("file_month").alias("covered_month")).distinct()
    daily_trips = counts.groupBy("pickup_day").agg(F.sum("count").alias("total_trips"))
    daily_trips = daily_trips.join(
        covered_months, format_month("pickup_day") == col("covered_month"), "left_semi"
    )
    daily_trips = join_weather(daily_trips, weather).dropna(subset=MEASURES)
    daily_trips = materialize(
        daily_trips.withColumn("weekend", expr("int(weekday(pickup_day) >= 5)"))
    )
    prediction = linear_fit(daily_trips, "total_trips", [*MEASURES, "weekend"])
    return daily_trips.select(
        "pickup_day", "total_trips", prediction.alias("expected_trips")
    )
