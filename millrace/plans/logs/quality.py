"""Data quality checks for log lines that cannot be parsed into events."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from millrace.operators.grok import matches
from millrace.plans.logs.feeds import FEED_PATTERNS, LINE_KEY, parse_log_events
from millrace.storage.scratch import materialize
from millrace.storage.tables import VersionedTable


def validate_log_files(lines: DataFrame, quarantine: VersionedTable) -> DataFrame:
    """Count valid and invalid lines per file, and publish invalid lines with a ``reason`` to the quarantine table.

    Lines are parsed once for both outputs. The raw message is materialized only for invalid lines.
    """
    reason = when(isnull("event_id"), "malformed").when(
        isnull("event_time"), "bad_time"
    )
    validated_lines = parse_log_events(lines).withColumn("reason", reason)
    validated_lines = materialize(
        validated_lines.selectExpr(
            *LINE_KEY,
            "feed",
            "event_id",
            "event_time",
            "reason",
            "IF(reason IS NULL, NULL, message) AS message"
        )
    )
    quarantine.publish(
        validated_lines.filter("reason IS NOT NULL").select(
            *LINE_KEY, "reason", "message"
        )
    )
    return validated_lines.groupBy("file_name", "feed").agg(
        expr("count(*) AS line_count"),
        expr("count_if(reason = 'malformed') AS malformed_lines"),
        expr("count_if(reason = 'bad_time') AS bad_time_lines"),
        expr("count(event_time) AS good_lines"),
        expr(
            "count(event_time) - count(DISTINCT IF(reason IS NULL, event_id, NULL)) AS repeated_lines"
        ),
        expr("min(event_time) AS first_event"),
        expr("max(event_time) AS last_event"),
    )


def find_unrecognized_lines(lines: DataFrame) -> DataFrame:
    """Return lines from any file that match no feed's pattern. A line in the wrong feed's file is still recognized."""
    return lines.filter(
        ~reduce(
            or_, (matches("message", pattern) for pattern in FEED_PATTERNS.values())
        )
    )
