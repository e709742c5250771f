"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import date, datetime
from millrace.plans.shoppers import segments
from millrace.plans.trips.metrics import TRIP_SCHEMA
from millrace.plans.trips.queries import daily_trips_with_weather
from tests.comparing import assert_rows

EVE = datetime(2024, 12, 31, 23, 50)
NEW_YEAR = datetime(2025, 1, 1)
DAY_AFTER = datetime(2025, 1, 2)


def test_day_missing_from_latest_payload_keeps_earlier_weather(spark, table, tmp_path):
    weather_df = table(
        "fetched_at timestamp_ntz, payload string",
        (
            NEW_YEAR,
            '{"daily": {"time": ["2025-01-01", "2025-01-02"], "temperature_2m_mean": [3, 4]}}',
        ),
        (DAY_AFTER, '{"daily": {"time": ["2025-01-02"], "temperature_2m_mean": [5]}}'),
    )
    weather_df.write.parquet(str(tmp_path / "weather_payloads.parquet"))
    trips_df = table(
        TRIP_SCHEMA, (NEW_YEAR, NEW_YEAR, 1.0), (DAY_AFTER, DAY_AFTER, 1.0)
    )
    trips_df.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    daily_df = daily_trips_with_weather(spark, str(tmp_path)).select(
        "pickup_day", "temperature_celsius"
    )
    assert_rows(daily_df, [(date(2025, 1, 1), 3.0), (date(2025, 1, 2), 5.0)])


def test_segmentation_warns_when_variance_exceeds_threshold(table, monkeypatch, caplog):
    monkeypatch.setattr(segments, "ACCEPTED_VARIANCE", 0.0)
    events_df = table(
        "user_id string, user_action string",
        ("a", "web"),
        ("b", "purchase"),
        ("c", "cart_add"),
    )
    assert segments.segment_shoppers(events_df, segments=2, max_starts=1).count() == 3
    assert "segments are loose" in caplog.text
