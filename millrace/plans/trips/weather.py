"""Parse daily weather from stored weather archive API responses, each with ``fetched_at`` and ``payload``.

Each payload contains an array of dates and one parallel array per measure.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr, from_json, inline, max_by, struct

from millrace.functions.numbers import round_significant
from millrace.functions.times import since_epoch, parse_date
from millrace.operators.merge import upsert
from millrace.operators.runs import iter_runs
from millrace.storage.tables import VersionedTable

# Measure names as returned by the weather archive API.
MEASURES = [
    "temperature_2m_mean",
    "wind_speed_10m_max",
    "precipitation_hours",
    "sunshine_duration",
]
PAYLOAD_SCHEMA = f"daily struct<time: array<string>, {', '.join(f'{name}: array<double>' for name in MEASURES)}>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_valid_payloads(payloads: DataFrame) -> DataFrame:
    """Return ``fetched_at`` and the parsed ``daily`` arrays, dropping error responses and malformed JSON."""
    # The parser returns partial results for truncated JSON. Wrapping it in an array validates the entire payload.
    well_formed = payloads.filter("json_array_length(concat('[', payload, ']')) = 1")
    parsed = well_formed.select(
        "fetched_at",
        inline(array(from_json("payload", PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS))),
    )
    return parsed.filter("daily.time IS NOT NULL")


def payload_days(valid_payloads: DataFrame) -> DataFrame:
    """Explode each payload into one row per day. A measure is null where its array is too short or missing."""
    exploded = valid_payloads.selectExpr(
        "fetched_at", "daily", "posexplode(daily.time) AS (place, time)"
    )
    return exploded.selectExpr(
        "fetched_at",
        "time",
        *(f"get(daily.{name}, place) AS {name}" for name in MEASURES),
    )


def latest_days(payloads: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return daily rows, with a parsed ``date``, from the latest valid payload fetched on or before ``as_of``."""
    if as_of is not None:
        payloads = payloads.filter(expr("date(fetched_at)") <= as_of)
    latest = parse_valid_payloads(payloads).orderBy(desc("fetched_at")).limit(1)
    return payload_days(latest).withColumn("date", parse_date("time"))


def get_latest_daily_weather(payloads: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each day across all valid payloads."""
    weather = payload_days(parse_valid_payloads(payloads))
    return (
        weather.groupBy("time")
        .agg(max_by(struct(*weather.columns), "fetched_at").alias("newest"))
        .select("newest.*")
    )


def convert_to_report_units(weather: DataFrame) -> DataFrame:
    """Rename the measures for the report and convert sunshine to hours, rounded to three significant figures."""
    return weather.select(
        parse_date("time").alias("date"),
        "time",
        expr("temperature_2m_mean AS temperature_celsius"),
        expr("wind_speed_10m_max AS wind_speed"),
        expr("precipitation_hours AS hours_precipitation"),
        round_significant(expr("sunshine_duration / 3600"), 3).alias("hours_sunshine"),
        "fetched_at",
    )


def update_daily_weather(payloads: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert unprocessed payloads into the table, oldest first, using ``date`` as the merge key."""
    weather = convert_to_report_units(payload_days(parse_valid_payloads(payloads)))
    batches = (
        (since_epoch(fetched_at), batch)
        for fetched_at, batch in iter_runs(weather, "fetched_at")
    )
    return (
        table.catch_up(
            batches, lambda existing, updates: upsert(existing, updates, ["date"])
        )
        or weather
    )
