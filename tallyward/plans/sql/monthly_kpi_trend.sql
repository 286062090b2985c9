WITH months AS (
    SELECT
        month_start,
        count(*) AS row_count,
        count(DISTINCT account_id) AS active_accounts,
        count(*) FILTER (is_flagged) AS flagged_count,
        coalesce(sum(cents), 0) / 100 AS total_volume_usd
    FROM $fact_measures
    WHERE txn_time IS NOT NULL
    GROUP BY month_start
),
rejected AS $quarantined_transactions,
flags AS $structuring_flags
SELECT
    m.*,
    (SELECT count(*) FROM rejected WHERE date_trunc('month', txn_time) = m.month_start)
        AS rows_quarantined,
    (SELECT count(*) FROM flags WHERE date_trunc('month', window_end) = m.month_start)
        AS new_structuring_flags,
    m.total_volume_usd / nullif(earlier.total_volume_usd, 0) AS volume_ratio
FROM months m
LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 MONTH = m.month_start
