"""DuckDB reference SQL for independently verifying the master table queries."""

_SHARED_COLUMNS = (
    "months_insured",
    "has_claims",
    "insured_name",
    "policy_start_date",
    "reserve_amount",
    "total_incurred",
    "claim_propensity",
    "broker_id",
)

_INPUT_CTES = """
claims AS (FROM claim_history WHERE claim_reference IS NOT NULL),
policies AS (SELECT * REPLACE (has_claims <> 0 AS has_claims) FROM policy_dim),
current_claims AS (
    SELECT *, min(date_loaded) OVER claim AS first_loaded, count(DISTINCT date_loaded) OVER claim AS load_count
    FROM claims
    WINDOW claim AS (PARTITION BY policy_number, claim_reference)
    QUALIFY row_number() OVER (claim ORDER BY date_loaded DESC, row_id) = 1
)
"""

# Select list for claim c, where non-null values from policy p override the shared columns.
ENRICHED_CLAIM_COLUMNS = (
    "c.* REPLACE ("
    + ", ".join(f"coalesce(p.{name}, c.{name}) AS {name}" for name in _SHARED_COLUMNS)
    + ")"
)

ENRICH_CLAIMS = f"""
WITH {_INPUT_CTES}
SELECT {ENRICHED_CLAIM_COLUMNS}
FROM claims c LEFT JOIN policies p ON c.policy_number = p.policy_number
"""

POLICY_OVERRIDE_AUDIT = f"WITH {_INPUT_CTES}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
        count(*) FILTER (c.{name} = p.{name}) AS confirmed,
        count(*) FILTER (c.{name} <> p.{name}) AS overridden,
        count(p.{name}) FILTER (c.{name} IS NULL) AS filled,
        count(c.{name}) FILTER (p.{name} IS NULL) AS kept,
        count(*) FILTER (c.{name} IS NULL AND p.{name} IS NULL) AS both_null
    FROM claims c JOIN policies p USING (policy_number)
    """ for name in _SHARED_COLUMNS)

CLAIMS_WITHOUT_POLICY = f"""
WITH {_INPUT_CTES}
SELECT policy_number, count(*) AS row_count, count(DISTINCT claim_reference) AS claim_count,
    min(date_loaded) AS first_loaded, max(date_loaded) AS last_loaded
FROM claims ANTI JOIN policies USING (policy_number) GROUP BY policy_number
"""

CLAIM_BROKER_CONFLICTS = f"""
WITH {_INPUT_CTES}
SELECT policy_number, broker_id, broker_id_of_policy, count(*) AS row_count, max(date_loaded) AS last_loaded,
    is_ambiguous
FROM claims JOIN (
    SELECT policy_number, broker_id AS broker_id_of_policy,
        count(*) OVER (PARTITION BY policy_number) > 1 AS is_ambiguous
    FROM policies WHERE broker_id IS NOT NULL GROUP BY policy_number, broker_id
) USING (policy_number)
WHERE broker_id <> broker_id_of_policy GROUP BY ALL
"""

BROKER_CLAIM_TOTALS = f"""
WITH {_INPUT_CTES}
SELECT coalesce((SELECT min(broker_id) FROM policies p WHERE p.policy_number = c.policy_number), c.broker_id)
        AS broker_id,
    claim_status, count(*) AS claim_count, count(DISTINCT policy_number) AS policy_count,
    count(*) FILTER (paid_amount > 10000) AS large_claims, sum(paid_amount) AS total_paid, avg(paid_amount) AS mean_paid
FROM current_claims c GROUP BY 1, 2
"""

UPSERT_LATEST_CLAIMS = (
    f"WITH {_INPUT_CTES} SELECT * EXCLUDE (row_id) FROM current_claims"
)

ROUTE_CLAIM_SUBSETS = f"""
WITH {_INPUT_CTES},
aged AS (
    SELECT row_id, policy_number, claim_reference, claim_status, date_reported, paid_amount,
        IF(TRY_CAST(date_reported AS DATE)::VARCHAR = date_reported AND length(date_reported) = 10,
            DATE '2025-07-15' - TRY_CAST(date_reported AS DATE), NULL) AS days_since_reported
    FROM claims
)
SELECT 'claims_last_90_days' AS subset, * FROM aged WHERE days_since_reported <= 90
UNION ALL
SELECT 'open_pending_claims', * REPLACE (NULL AS days_since_reported) FROM aged WHERE claim_status = 'Open'
UNION ALL
SELECT 'paid_amount_greater_10000', * REPLACE (NULL AS days_since_reported) FROM aged WHERE paid_amount > 10000
"""

SELECT_COLUMNS_BY_RULE = """
SELECT row_id, policy_number, coalesce(has_claims, false) AS has_claims, claim_reference AS claim_id,
    claim_status AS status, loss_type, coalesce(paid_amount, 0) AS paid_amount,
    coalesce(reserve_amount, 0) AS reserve_amount, coalesce(total_incurred, 0) AS total_incurred,
    coalesce(claim_propensity, 0) AS claim_propensity, broker_id
FROM claim_history
"""
