"""DuckDB reference SQL for independently verifying the customer queries."""

_FIELDS = ("first_name", "last_name", "age", "state", "zip")

_SNAPSHOT_CTES = f"""
calendar AS (
    SELECT taken_at, row_number() OVER (ORDER BY taken_at) AS step FROM customer_snapshots GROUP BY taken_at
),
accepted AS (
    SELECT seq, step, struct_pack({", ".join(_FIELDS)}) AS fields
    FROM (SELECT DISTINCT * FROM customer_snapshots WHERE seq IS NOT NULL) JOIN calendar USING (taken_at)
    QUALIFY count(*) OVER (PARTITION BY seq, step) = 1
),
compared AS (
    SELECT seq, taken_at, older.fields AS was, newer.fields AS becomes
    FROM (SELECT * REPLACE (step + 1 AS step) FROM accepted) older
    FULL JOIN accepted newer USING (seq, step)
    JOIN calendar USING (step)
),
changes AS (
    SELECT seq, unnest(coalesce(becomes, was)),
        CASE WHEN was IS NULL THEN 'INSERT' WHEN becomes IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
        taken_at AS data_change_datetime
    FROM compared WHERE was IS DISTINCT FROM becomes
)
"""


def _build_mask_sql(*columns: str) -> str:
    return ", ".join(
        rf"regexp_replace({name}::VARCHAR, '[^\n]', '*', 'g') AS {name}"
        for name in columns
    )


CUSTOMER_CHANGE_BACKFILL = f"WITH {_SNAPSHOT_CTES} FROM changes"

SNAPSHOT_DIFF_LATEST = f"WITH {_SNAPSHOT_CTES} FROM changes WHERE data_change_datetime = (SELECT max(taken_at) FROM calendar)"

MASKED_CHANGE_LOG = f"""
WITH {_SNAPSHOT_CTES} SELECT * REPLACE ({_build_mask_sql("first_name", "last_name", "age", "zip")}) FROM changes
"""

CUSTOMER_FIELD_CHANGES = f"WITH {_SNAPSHOT_CTES}" + " UNION ALL ".join(f"""
    SELECT seq, taken_at AS changed_at, '{name}' AS column_name,
        was.{name}::VARCHAR AS old_value, becomes.{name}::VARCHAR AS new_value
    FROM compared WHERE was IS NOT NULL AND becomes IS NOT NULL AND was.{name} IS DISTINCT FROM becomes.{name}
    """ for name in _FIELDS)

CUSTOMER_VALIDITY_HISTORY = f"""
WITH {_SNAPSHOT_CTES},
periods AS (
    SELECT seq, fields, min(step) AS first_step, max(step) AS last_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY seq, fields ORDER BY step) AS island FROM accepted)
    GROUP BY seq, fields, island
)
SELECT seq, fields.*, row_number() OVER (PARTITION BY seq ORDER BY first_step) AS version_no,
    opening.taken_at AS valid_from, closing.taken_at AS valid_to, closing.taken_at IS NULL AS is_current
FROM periods
JOIN calendar opening ON opening.step = first_step
LEFT JOIN calendar closing ON closing.step = last_step + 1
"""

APPLY_CHANGES_TO_REPLICA = f"""
WITH {_SNAPSHOT_CTES}
SELECT * RENAME (operation AS last_operation, data_change_datetime AS last_changed_at) FROM changes
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY data_change_datetime DESC) = 1 AND operation <> 'DELETE'
"""

READ_SNAPSHOT_VERSIONS = """
SELECT (dense_rank() OVER (ORDER BY taken_at DESC) - 1)::INTEGER AS versions_back, *
FROM customer_snapshots QUALIFY versions_back <= 1
"""

SNAPSHOT_KEY_VIOLATIONS = f"""
SELECT taken_at, seq,
    CASE WHEN seq IS NULL THEN 'null_key' WHEN variant_count = 1 THEN 'repeated' ELSE 'conflict' END AS problem,
    row_count, variant_count
FROM (
    SELECT taken_at, seq, count(*) AS row_count, count(DISTINCT ({", ".join(_FIELDS)})) AS variant_count
    FROM customer_snapshots GROUP BY taken_at, seq
)
WHERE seq IS NULL OR row_count > 1
"""

MASKED_ACCOUNTS = f"""
SELECT * REPLACE (
    {_build_mask_sql("first_name", "last_name", "email", "ip_address", "phone_number", "date_of_birth")},
    {_build_mask_sql("ssn", "address", "city", "postal_code", "notes_extra")}
)
FROM raw_customer_data
"""

TABLE_PROFILE = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customer_data)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
described AS (
    SELECT column_name, ordinal_position AS column_no, IF(data_type = 'VARCHAR', 'string', 'bigint') AS data_type
    FROM information_schema.columns WHERE table_name = 'raw_customer_data'
)
SELECT column_name, column_no, data_type, count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    IF(data_type = 'string', count(*) FILTER (value = ''), NULL) AS empty_count,
    IF(data_type = 'string', max(length(value)), NULL) AS max_length
FROM described LEFT JOIN cells USING (column_name) GROUP BY column_name, column_no, data_type
"""

# Digest values are implementation-specific, so this query returns the underlying rows as JSON instead.
SNAPSHOT_RANGE_CONTENTS = f"""
WITH {_SNAPSHOT_CTES}
SELECT taken_at, seq >> 3 AS range_no, count(becomes) AS row_count,
    to_json(list((seq, becomes) ORDER BY seq) FILTER (becomes IS NOT NULL))::VARCHAR AS digest,
    bool_or(was IS DISTINCT FROM becomes) AS changed, count(*) - count(was) AS inserts,
    count(*) FILTER (was IS NOT NULL AND becomes IS NOT NULL AND was IS DISTINCT FROM becomes) AS updates,
    count(*) - count(becomes) AS deletes
FROM compared GROUP BY 1, 2
"""
