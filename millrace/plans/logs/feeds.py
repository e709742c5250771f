"""Define the three log feeds and parse their lines into events.

Every function takes a DataFrame with at least ``file_name`` and ``message``, and preserves its columns.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.times import format_minute, parse_utc_timestamp
from millrace.operators.dedup import first_per_key
from millrace.operators.grok import grok, grok_by
from millrace.sources.logs import assign_feeds

# Glob patterns for each feed's rotated files. Active log files have no rotation suffix yet and are skipped.
FEED_FILES = {
    "web": "web_*.log.*",
    "cart": "cart_*.log.*",
    "purchase": "purchase_*.log.*",
}

# Grok pattern for each feed, with the name and type of every field.
FEED_PATTERNS = {
    "web": (
        "%{TIMESTAMP_ISO8601:timestamp} event_id=%{UUID:event_id} type=%{WORD:event_type} user_id=%{WORD:user_id} "
        'path=%{URIPATHPARAM:path} referrer=%{URIPATHPARAM:referrer} user_agent="%{DATA:user_agent}"'
    ),
    "cart": (
        "%{TIMESTAMP_ISO8601:timestamp} event_id=%{UUID:event_id} type=%{WORD:event_type} user_id=%{WORD:user_id} "
        "cart_id=%{WORD:cart_id} action=%{WORD:cart_action} product_id=%{INT:product_id:int} "
        "quantity=%{INT:quantity:int} price=%{NUMBER:price:double}"
    ),
    "purchase": (
        "%{TIMESTAMP_ISO8601:timestamp} event_id=%{UUID:event_id} type=%{WORD:event_type} user_id=%{WORD:user_id} "
        "cart_id=%{WORD:cart_id} order_id=%{WORD:order_id} total=%{NUMBER:total_amount:double} "
        "currency=%{WORD:currency} payment_method=%{WORD:payment_method}"
    ),
}

EVENT_COLUMNS = ["event_id", "event_time", "user_id", "user_action"]
LINE_KEY = ["file_name", "line_no"]
ARRIVAL_ORDER = ["file_modified", *LINE_KEY]


def filter_feed_lines(lines: DataFrame, feeds: Iterable[str] = FEED_FILES) -> DataFrame:
    """Keep the lines from the given feeds' files and add a ``feed`` column."""
    return assign_feeds(lines, {feed: FEED_FILES[feed] for feed in feeds})


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's lines into typed fields, which are null for malformed lines."""
    return grok(
        filter_feed_lines(lines, [feed]).drop("feed"), "message", FEED_PATTERNS[feed]
    )


def well_formed(
    lines: DataFrame,
    feeds: Iterable[str] = FEED_FILES,
    fields: Iterable[str] | None = None,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse the given feeds into one DataFrame, dropping malformed lines and extracting ``fields`` (default: all)."""
    patterns = {feed: FEED_PATTERNS[feed] for feed in feeds}
    return grok_by(
        filter_feed_lines(lines, patterns),
        "message",
        "feed",
        patterns,
        fields,
        types,
        drop_unmatched=True,
    )


def parse_log_events(lines: DataFrame) -> DataFrame:
    """Parse all feeds, adding the event columns and ``time_pretty``, which are null for malformed lines.

    ``user_action`` is the event type, suffixed with the cart action for the cart feed.
    """
    fields = ["timestamp", "event_id", "event_type", "user_id", "cart_action"]
    parsed_lines = grok_by(
        filter_feed_lines(lines), "message", "feed", FEED_PATTERNS, fields
    )
    action = expr("IF(feed = 'cart', concat(event_type, '_', cart_action), event_type)")
    events = parsed_lines.withColumns(
        {"event_time": parse_utc_timestamp("timestamp"), "user_action": action}
    )
    return events.withColumn("time_pretty", format_minute("event_time")).drop(
        "timestamp", "event_type", "cart_action"
    )


def deduplicate_events(lines: DataFrame) -> DataFrame:
    """Keep the first record received for each ``event_id``, since log rotation redelivers some lines."""
    events = (
        parse_log_events(lines)
        .filter("event_id IS NOT NULL")
        .select(*EVENT_COLUMNS, *ARRIVAL_ORDER)
    )
    return first_per_key(events, ["event_id"], ARRIVAL_ORDER)
