"""DuckDB reference SQL for independently verifying the trip and weather queries."""

_TRIP_MINUTES = (
    "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 60000000"
)

WEATHER_CTES = """
usable AS (
    SELECT fetched_at, TRY_CAST(payload AS JSON) -> 'daily' AS daily FROM weather_payloads
    WHERE json_type(daily, '$.time') = 'ARRAY'
),
payload_days AS (
    FROM (
        SELECT fetched_at,
            unnest((daily -> 'time')::VARCHAR[]) AS time,
            unnest((daily -> 'temperature_2m_mean')::DOUBLE[]) AS temperature_2m_mean,
            unnest((daily -> 'wind_speed_10m_max')::DOUBLE[]) AS wind_speed_10m_max,
            unnest((daily -> 'precipitation_hours')::DOUBLE[]) AS precipitation_hours,
            unnest((daily -> 'sunshine_duration')::DOUBLE[]) AS sunshine_duration
        FROM usable
    )
    WHERE time IS NOT NULL
),
latest_days AS (FROM payload_days WHERE fetched_at = (SELECT max(fetched_at) FROM usable)),
report_days AS (
    SELECT time::DATE AS date, time, temperature_2m_mean AS temperature_celsius, wind_speed_10m_max AS wind_speed,
        precipitation_hours AS hours_precipitation,
        printf('%.2e', sunshine_duration / 3600 * (1 + 1e-13))::DOUBLE AS hours_sunshine, fetched_at
    FROM payload_days
)
"""


def build_daily_metrics_sql(trips_table: str) -> str:
    """Build the daily metrics query for ``trips_table``."""
    return f"""
    SELECT tpep_pickup_datetime::DATE AS pickup_day, sum(total_amount) AS total_amount,
        count(tpep_pickup_datetime) AS total_trips, sum({_TRIP_MINUTES})::BIGINT AS total_driving_time,
        avg({_TRIP_MINUTES}) AS average_trip_time
    FROM {trips_table} GROUP BY 1
    """


DAILY_TRIP_METRICS = build_daily_metrics_sql("taxi_trips")

DAILY_TRIPS_WITH_WEATHER = f"""
WITH {WEATHER_CTES}
SELECT * EXCLUDE (date, fetched_at) FROM ({DAILY_TRIP_METRICS})
LEFT JOIN (FROM report_days QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY date)) ON date = pickup_day
"""

WEATHER_PAYLOAD_ROWS = f"WITH {WEATHER_CTES} FROM payload_days"

UPSERT_DAILY_WEATHER = f"""
WITH {WEATHER_CTES} FROM report_days QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY date)
"""

TRIPS_BY_WEATHER_BAND = f"""
WITH {WEATHER_CTES}
SELECT precipitation_hours > 0 AS is_wet, (floor(temperature_2m_mean / 5) * 5)::INTEGER AS temperature_band,
    count(DISTINCT tpep_pickup_datetime::DATE) AS day_count, count(*) AS trip_count,
    trip_count / day_count AS trips_per_day, avg(total_amount) AS mean_amount, avg({_TRIP_MINUTES}) AS mean_trip_minutes
FROM taxi_trips LEFT JOIN latest_days ON time::DATE = tpep_pickup_datetime::DATE
WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

DEMAND_BY_DAY = f"""
WITH {WEATHER_CTES}
SELECT time::DATE AS pickup_day, count(*) AS total_trips, temperature_2m_mean, wind_speed_10m_max,
    precipitation_hours, sunshine_duration, isodow(time::DATE) >= 6 AS weekend
FROM taxi_trips JOIN latest_days ON time::DATE = tpep_pickup_datetime::DATE
WHERE time[:7] IN (SELECT file_month FROM taxi_trips)
    AND temperature_2m_mean + wind_speed_10m_max + precipitation_hours + sunshine_duration IS NOT NULL
GROUP BY ALL
"""

TRIP_SECONDS_BY_ZONE = """
SELECT pu_location_id, list((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000)
FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL GROUP BY 1
"""
