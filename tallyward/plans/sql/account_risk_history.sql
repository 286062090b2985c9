WITH states AS (
    SELECT
        *,
        if(is_deleted, [], [jurisdiction, risk_rating, kyc_status]) AS state
    FROM (SELECT *, false AS is_deleted FROM accounts UNION ALL BY NAME FROM $usable_updates)
    QUALIFY row_number() OVER (PARTITION BY account_id, effective_at ORDER BY update_id DESC) = 1
),
changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY account_id ORDER BY effective_at NULLS FIRST)
)
SELECT
    account_id,
    CAST(count(*) FILTER (NOT is_deleted) OVER timeline AS INT) AS version_no,
    jurisdiction, risk_rating, kyc_status,
    effective_at AS valid_from,
    lead(effective_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY account_id ORDER BY effective_at NULLS FIRST)
QUALIFY NOT is_deleted
