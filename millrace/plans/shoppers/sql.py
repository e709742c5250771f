"""DuckDB reference SQL for independently verifying the event history queries."""

from millrace.plans.logs.sql import PARSED_LINE_CTES


def build_session_ctes(
    events_table: str, gap_minutes: int = 30, purchase_exempt: bool = True
) -> str:
    """Build window-based sessionization CTEs: ``tagged`` (one row per event) and ``measured`` (one per session)."""
    return f"""
    ordered AS (
        SELECT event_id, event_time, user_id, user_action, row_number() OVER by_user AS place,
            (epoch_us(event_time) - epoch_us(lag(event_time) OVER by_user)) // 60000000 AS timediff
        FROM {events_table} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
        WINDOW by_user AS (PARTITION BY user_id ORDER BY event_time, event_id NULLS FIRST, user_action NULLS FIRST)
    ),
    flagged AS (
        SELECT *, place = 1 AS new_user, coalesce(timediff > {gap_minutes}, false) AS max_time_inactive_hit,
            new_user OR max_time_inactive_hit
                AND NOT ({purchase_exempt} AND user_action IS NOT DISTINCT FROM 'purchase') AS new_session_hit
        FROM ordered
    ),
    tagged AS (
        SELECT *, (sum(new_session_hit::INTEGER) OVER (PARTITION BY user_id ORDER BY place))::BIGINT AS session_seq
        FROM flagged
    ),
    spans AS (
        SELECT user_id, session_seq, min(event_time) AS session_start, max(event_time) AS session_end,
            min(event_time) FILTER (user_action = 'purchase') AS first_purchase_at,
            count(*) FILTER (user_action = 'web') AS count_of_web_activities,
            count(user_action) AS count_of_total_activities,
            count(*) FILTER (user_action LIKE 'cart%') AS count_of_cart_activities,
            count(*) FILTER (user_action LIKE 'purchase%') AS count_of_purchase_activities,
            epoch_us(first_purchase_at) - epoch_us(session_start) AS time_to_purchase_us,
            epoch_us(session_end) - epoch_us(session_start) AS total_session_time_us,
            string_agg(
                CASE user_action WHEN 'web' THEN 'w' WHEN 'cart_add' THEN 'a' WHEN 'purchase' THEN 'p' ELSE '-' END,
                '' ORDER BY place
            ) AS steps
        FROM tagged GROUP BY user_id, session_seq
    ),
    measured AS (
        SELECT *,
            printf('%dm %ds', time_to_purchase_us // 60000000, time_to_purchase_us // 1000000 % 60)
                AS time_to_purchase,
            printf('%dm %ds', total_session_time_us // 60000000, total_session_time_us // 1000000 % 60)
                AS total_session_time
        FROM spans
    )
    """


_SESSION_CTES = build_session_ctes("event_history")

SESSIONIZE_EVENTS = f"WITH {_SESSION_CTES} SELECT * EXCLUDE (place) FROM tagged"

LATEST_BUYER_SESSIONS = f"""
WITH {_SESSION_CTES}, {PARSED_LINE_CTES}
SELECT user_id, session_seq, session_start, session_end, first_purchase_at, COLUMNS('^count_of_') FROM measured
WHERE user_id IN (SELECT user_id FROM parsed WHERE feed = 'purchase' QUALIFY file_modified = max(file_modified) OVER ())
"""

SESSIONIZE_GLOBAL_IDS = f"""
WITH {_SESSION_CTES}
SELECT event_id, event_time, user_id, user_action, dense_rank() OVER (ORDER BY user_id, session_seq) AS session
FROM tagged
"""

SESSION_METRICS = (
    f"WITH {_SESSION_CTES} SELECT * EXCLUDE (first_purchase_at, steps) FROM measured"
)

SESSION_METRICS_BACKFILL = f"""
WITH {PARSED_LINE_CTES},
all_events AS (FROM event_history UNION ALL BY NAME FROM parsed WHERE file_modified > TIMESTAMP '2025-01-01'),
{build_session_ctes("all_events")}
SELECT row_number() OVER (ORDER BY user_id, session_seq) AS session, user_id, COLUMNS('^count_of_'),
    time_to_purchase, total_session_time
FROM measured
"""

SESSION_FUNNEL_DAILY = f"""
WITH {_SESSION_CTES}
SELECT session_start::DATE AS session_day, count(*) AS sessions, count(DISTINCT user_id) AS shoppers,
    count(*) FILTER (steps LIKE '%w%') AS browsed,
    count(*) FILTER (steps LIKE '%w%a%') AS carted,
    count(*) FILTER (regexp_matches(steps, 'w.*a.*p')) AS completed,
    count(*) FILTER (steps LIKE '%p%') AS purchased,
    purchased / sessions AS conversion_rate,
    avg(time_to_purchase_us) / 1e6 AS mean_seconds_to_purchase
FROM measured GROUP BY 1
"""

SHOPPER_SUMMARY = f"""
WITH {_SESSION_CTES}
SELECT user_id, count(*) AS events, count(*) FILTER (user_action = 'purchase') AS purchases,
    max(session_seq) AS sessions, count(DISTINCT session_seq) FILTER (user_action = 'purchase') AS buying_sessions,
    min(event_time) AS first_seen, first(user_action ORDER BY place) AS first_action,
    max(event_time) AS last_seen, last(user_action ORDER BY place) AS last_action,
    min(event_time) FILTER (user_action = 'purchase') AS first_purchase_at
FROM tagged GROUP BY user_id
"""

SESSION_GAP_SWEEP = " UNION ALL ".join(f"""(
    WITH {build_session_ctes("event_history", gap, exempt)}
    SELECT {gap} AS gap_minutes, {exempt} AS purchase_exempt, count(*) AS sessions,
        count(*) FILTER (length(steps) = 1) AS single_event_sessions,
        avg(total_session_time_us) / 1e6 AS mean_session_seconds
    FROM measured
    )""" for gap in (5, 15, 30, 60, 120) for exempt in (True, False))

DEDUP_EVENTS_KEEP_FIRST = """
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM event_history
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY loaded_at, event_time NULLS FIRST, user_id NULLS FIRST, user_action NULLS FIRST
) = 1
"""

SORTED_EVENT_EXPORT = """
SELECT row_number() OVER (
    ORDER BY user_id NULLS FIRST, event_time NULLS FIRST, event_id NULLS FIRST, user_action NULLS FIRST, loaded_at
) AS row_no, *
FROM event_history
"""

STAMPED_EVENT_EXPORTS = """
SELECT unnest(['csv', 'jsonl']) AS export_format, epoch_us(loaded_at) // 1000 AS export_stamp, * EXCLUDE (loaded_at)
FROM event_history
"""

EXACT_DAILY_SHOPPERS = """
WITH visits AS (SELECT event_time::DATE AS day, user_id FROM event_history WHERE user_id IS NOT NULL)
SELECT day AS event_day, count(*) AS event_count, count(DISTINCT user_id) AS shoppers,
    (SELECT count(DISTINCT user_id) FROM visits week WHERE week.day BETWEEN visits.day - 6 AND visits.day)
        AS shoppers_7d
FROM visits WHERE day IS NOT NULL GROUP BY day
"""
