SELECT
    CAST(grouping(jurisdiction, risk_rating, month_start) AS INT) AS grouping_level,
    jurisdiction, risk_rating, month_start,
    count(*) AS row_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(cents), 0) / 100 AS total_volume_usd,
    count(*) FILTER (is_large_transaction) AS large_transaction_count
FROM $fact_measures
GROUP BY CUBE (jurisdiction, risk_rating, month_start)
HAVING count(*) > 0
