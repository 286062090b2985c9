WITH active_days AS (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY account_id ORDER BY txn_date) AS gap
    FROM (SELECT DISTINCT account_id, txn_date FROM $fact_measures WHERE txn_date IS NOT NULL)
),
pauses AS (
    SELECT
        account_id,
        max(txn_date) AS last_active_date,
        CAST((SELECT max(txn_date) FROM active_days) - max(txn_date) AS INT) AS days_silent,
        CAST(max(gap) AS INT) AS longest_gap_days,
        first(txn_date ORDER BY gap DESC, txn_date) FILTER (gap IS NOT NULL) AS gap_end_date
    FROM accounts
    LEFT JOIN active_days USING (account_id)
    GROUP BY account_id
)
SELECT
    *,
    CASE
        WHEN last_active_date IS NULL THEN 'NEVER_ACTIVE'
        WHEN days_silent >= 90 THEN 'DORMANT'
        WHEN longest_gap_days >= 90 THEN 'REACTIVATED'
        ELSE 'ACTIVE'
    END AS activity_status
FROM pauses
