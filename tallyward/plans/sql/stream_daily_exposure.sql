SELECT
    txn_date, jurisdiction,
    count(*) AS row_count,
    coalesce(sum(cents), 0) / 100 AS total_volume_usd,
    count(*) FILTER (is_large_transaction) AS large_transaction_count,
    count(*) FILTER (is_high_risk_counterparty) AS high_risk_counterparty_count
FROM $fact_measures
WHERE received_at <= txn_time + INTERVAL 72 HOURS
GROUP BY ALL
