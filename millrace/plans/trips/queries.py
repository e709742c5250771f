"""Queries over ``taxi_trips`` and the weather archive API responses in ``weather_payloads``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.trips.demand import (
    aggregate_demand_by_weather,
    predict_demand,
    join_weather,
)
from millrace.plans.trips.metrics import (
    compute_daily_metrics,
    estimate_duration_quantiles,
)
from millrace.plans.trips.weather import (
    convert_to_report_units,
    latest_days,
    get_latest_daily_weather,
    payload_days,
    update_daily_weather,
    parse_valid_payloads,
)
from millrace.sources.tables import load_table
from millrace.storage.scratch import new_scratch_path
from millrace.storage.tables import VersionedTable


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "taxi_trips")


def _load_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "weather_payloads")


def daily_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, trip count and driving time per pickup day."""
    return compute_daily_metrics(_load_trips(spark, data_dir))


def daily_trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily trip metrics for all years with the latest weather record for each day."""
    weather = convert_to_report_units(
        get_latest_daily_weather(_load_weather_payloads(spark, data_dir))
    )
    return join_weather(compute_daily_metrics(_load_trips(spark, data_dir)), weather)


def approx_trip_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail trip durations per pickup zone, since outliers would distort a mean."""
    return estimate_duration_quantiles(_load_trips(spark, data_dir))


def weather_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays of each valid payload into one row per day."""
    return payload_days(parse_valid_payloads(_load_weather_payloads(spark, data_dir)))


def upsert_daily_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert payloads into the daily weather table and return it, keeping the latest record for each day."""
    table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "trips"), "revised_daily_weather"
    )
    return update_daily_weather(_load_weather_payloads(spark, data_dir), table)


def trips_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand, revenue and trip duration by wet/dry day and temperature band."""
    return aggregate_demand_by_weather(
        _load_trips(spark, data_dir),
        latest_days(_load_weather_payloads(spark, data_dir)),
    )


def trip_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual daily trip counts and the counts predicted from weather and a weekend flag."""
    return predict_demand(
        _load_trips(spark, data_dir),
        latest_days(_load_weather_payloads(spark, data_dir)),
    )
