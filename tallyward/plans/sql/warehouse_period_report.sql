SELECT
    txn_date, transaction_type,
    count(*) AS row_count,
    count(DISTINCT account_id) AS account_count,
    coalesce(sum(cents), 0) / 100 AS total_volume_usd,
    count(*) FILTER (is_flagged) AS flagged_count
FROM $fact_measures
WHERE txn_time >= TIMESTAMP '2025-03-08' AND txn_time < TIMESTAMP '2025-04-16'
GROUP BY ALL
