SELECT
    jurisdiction,
    count(DISTINCT account_id) AS account_count,
    sum(cents) / 100 AS total_volume_usd,
    count(*) FILTER (is_large_transaction) AS large_transaction_count
FROM $fact_measures
GROUP BY jurisdiction
ORDER BY total_volume_usd DESC NULLS LAST, jurisdiction
