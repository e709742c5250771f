"""Independent reference implementations of the log queries in DuckDB SQL."""

PARSED_LINE_CTES = r"""
fed AS (
    SELECT *, regexp_extract(file_name, '^(web|cart|purchase)_.*\.log\..*$', 1) AS feed FROM activity_logs
),
checked AS (
    SELECT *, IF(regexp_full_match(message,
        '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d) '
        || 'event_id=[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12} type=\w+ user_id=\w+ '
        || CASE feed
            WHEN 'web' THEN 'path=/\S* referrer=/\S* user_agent=".*"'
            WHEN 'cart' THEN 'cart_id=\w+ action=\w+ product_id=[+-]?\d+ quantity=[+-]?\d+ price=[+-]?\d+(\.\d+)?'
            ELSE 'cart_id=\w+ order_id=\w+ total=[+-]?\d+(\.\d+)? currency=\w+ payment_method=\w+'
        END), string_split(message, ' '), NULL) AS words,
        [word[strpos(word, '=') + 1:] FOR word IN words] AS f
    FROM fed WHERE feed <> ''
),
parsed AS (
    SELECT file_name, line_no, file_modified, message, feed,
        f[1] AS timestamp, f[2] AS event_id, f[3] AS event_type, f[4] AS user_id,
        IF(f[1][12:13] < '24', TRY_CAST(f[1] AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL) AS event_time,
        IF(feed = 'cart', f[3] || '_' || f[6], f[3]) AS user_action,
        IF(feed = 'web', f[5], NULL) AS path,
        IF(feed = 'web', f[6], NULL) AS referrer,
        IF(feed = 'web', array_to_string(words[7:], ' ')[13:-2], NULL) AS user_agent,
        IF(feed <> 'web', f[5], NULL) AS cart_id,
        IF(feed = 'cart', f[6], NULL) AS cart_action,
        IF(feed = 'cart', TRY_CAST(f[7] AS INTEGER), NULL) AS product_id,
        IF(feed = 'cart', TRY_CAST(f[8] AS INTEGER), NULL) AS quantity,
        IF(feed = 'cart', f[9], NULL) AS price_text,
        price_text::DOUBLE AS price,
        IF(feed = 'purchase', f[6], NULL) AS order_id,
        IF(feed = 'purchase', f[7], NULL) AS total_text,
        total_text::DOUBLE AS total_amount,
        IF(feed = 'purchase', f[8], NULL) AS currency,
        IF(feed = 'purchase', f[9], NULL) AS payment_method
    FROM checked
),
well_formed AS (SELECT * FROM parsed WHERE event_id IS NOT NULL)
"""

_CARTS_CTE = """
carts AS (
    SELECT user_id, cart_id, count(*) AS moves, sum(units)::BIGINT AS units,
        sum(units * round(price_text::DECIMAL(30, 12) * 100))::BIGINT AS value_cents,
        max(event_time) AS last_move_at
    FROM (
        SELECT DISTINCT ON (message) *, IF(cart_action = 'add', 1, -1) * quantity::BIGINT AS units
        FROM well_formed WHERE cart_action IN ('add', 'remove') AND quantity IS NOT NULL
    )
    GROUP BY user_id, cart_id
)
"""

_COMMON_LINE_COLUMNS = (
    "file_name, line_no, message, timestamp, event_id, event_type, user_id"
)

PARSE_WEB_LOGS = f"""
WITH {PARSED_LINE_CTES}
SELECT {_COMMON_LINE_COLUMNS}, path, referrer, user_agent FROM parsed WHERE feed = 'web'
"""

PARSE_CART_LOGS = f"""
WITH {PARSED_LINE_CTES}
SELECT {_COMMON_LINE_COLUMNS}, cart_id, cart_action, product_id, quantity, price FROM parsed WHERE feed = 'cart'
"""

PARSE_PURCHASE_LOGS = f"""
WITH {PARSED_LINE_CTES}
SELECT {_COMMON_LINE_COLUMNS}, cart_id, order_id, total_amount, currency, payment_method FROM parsed WHERE feed = 'purchase'
"""

UNIFY_LOG_EVENTS = f"""
WITH {PARSED_LINE_CTES}
SELECT file_name, line_no, message, event_time AS timestamp, event_id, user_id, user_action,
    strftime(event_time, '%Y-%m-%d %H:%M') AS time_pretty
FROM parsed
"""

LOG_FEEDS_WIDE_UNION = f"""
WITH {PARSED_LINE_CTES}
SELECT file_name, line_no, feed, event_time, event_id, user_id, path, referrer, user_agent, cart_id, cart_action,
    product_id, quantity, price, order_id, total_amount, currency, payment_method
FROM well_formed
"""

LOG_FILE_QUALITY = f"""
WITH {PARSED_LINE_CTES}
SELECT file_name, feed, count(*) AS line_count, count(*) - count(event_id) AS malformed_lines,
    count(event_id) - count(event_time) AS bad_time_lines, count(event_time) AS good_lines,
    good_lines - count(DISTINCT event_id) FILTER (event_time IS NOT NULL) AS repeated_lines,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM parsed GROUP BY file_name, feed
"""

MERGE_NEW_EVENTS = f"""
WITH {PARSED_LINE_CTES}
SELECT *, false AS inserted FROM event_history
UNION ALL
SELECT event_id, event_time, user_id, user_action, file_modified, true
FROM well_formed ANTI JOIN event_history USING (event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_modified, file_name, line_no) = 1
"""

ABANDONED_CARTS = f"""
WITH {PARSED_LINE_CTES}, {_CARTS_CTE}
SELECT * FROM carts ANTI JOIN (FROM well_formed WHERE feed = 'purchase') USING (user_id, cart_id) WHERE units > 0
"""

ORDER_CART_RECONCILIATION = f"""
WITH {PARSED_LINE_CTES}, {_CARTS_CTE},
first_lines AS (
    SELECT *, round(total_text::DECIMAL(30, 12) * 100)::BIGINT AS total_cents FROM well_formed WHERE feed = 'purchase'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_modified, file_name, line_no) = 1
)
SELECT order_id, user_id, cart_id, currency, total_cents, value_cents AS cart_cents,
    CASE WHEN value_cents = total_cents THEN 'match' WHEN moves > 0 THEN 'mismatch' ELSE 'no_cart' END AS outcome
FROM first_lines LEFT JOIN carts USING (user_id, cart_id)
"""

PURCHASE_LAST_PAGE = f"""
WITH {PARSED_LINE_CTES},
page_views AS (
    FROM well_formed WHERE feed = 'web' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY event_id DESC, path DESC) = 1
)
SELECT p.file_name, p.line_no, p.user_id, p.order_id, p.event_time AS purchased_at,
    v.path AS last_path, v.event_time AS viewed_at
FROM (FROM well_formed WHERE feed = 'purchase' AND event_time IS NOT NULL) p
ASOF LEFT JOIN page_views v ON p.user_id = v.user_id AND p.event_time >= v.event_time
"""

PAGE_LINKS = f"""
WITH {PARSED_LINE_CTES}
SELECT split_part(referrer, '?', 1) AS source, split_part(path, '?', 1) AS target, count(*) AS weight
FROM well_formed WHERE feed = 'web' GROUP BY ALL
"""
