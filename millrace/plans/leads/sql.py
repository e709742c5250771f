"""Independent reference implementations of the lead queries in DuckDB SQL."""

_PULL_CTES = """
calendar AS (SELECT pulled_at, row_number() OVER (ORDER BY pulled_at) AS step FROM lead_reports GROUP BY pulled_at),
pulls AS (FROM lead_reports JOIN calendar USING (pulled_at))
"""

STATUS_DELTA_HISTORY = f"""
WITH {_PULL_CTES},
counts AS (SELECT pulled_at, step, status, count(status) AS status_count FROM pulls GROUP BY ALL)
SELECT newer.pulled_at, newer.status, newer.status_count, newer.status_count - older.status_count AS delta
FROM counts newer LEFT JOIN counts older ON older.status = newer.status AND older.step = greatest(newer.step - 1, 1)
"""

LEAD_STATUS_TRANSITIONS = f"""
WITH {_PULL_CTES}
SELECT calendar.pulled_at,
    CASE WHEN older.lead_id IS NULL THEN 'added' WHEN newer.lead_id IS NULL THEN 'removed'
        WHEN older.status IS DISTINCT FROM newer.status THEN 'moved' ELSE 'stayed' END AS movement,
    older.status AS from_status, newer.status AS to_status, count(*) AS lead_count
FROM pulls older FULL JOIN pulls newer ON older.lead_id = newer.lead_id AND older.step + 1 = newer.step
JOIN calendar ON calendar.step = coalesce(newer.step, older.step + 1) AND calendar.step > 1
GROUP BY ALL
"""

TOP_LEADS_PREVIEW = """
SELECT (row_number() OVER (ORDER BY deal_value DESC, email, last_name, first_name, company_name))::INTEGER AS row_no,
    deal_value, email, last_name, first_name, company_name
FROM customer_leads QUALIFY row_no <= 10
"""
