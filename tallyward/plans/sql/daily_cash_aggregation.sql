SELECT
    account_id, txn_date,
    count(*) AS cash_count,
    sum(cents) / 100 AS cash_total_usd,
    max(amount_usd) AS largest_usd,
    NOT bool_or(is_large_transaction) AS only_in_aggregate
FROM $fact_measures
WHERE transaction_type = 'CASH_EQUIVALENT' AND txn_time IS NOT NULL AND amount_usd IS NOT NULL
GROUP BY ALL
HAVING sum(cents) >= 100 * $large_transaction_usd_threshold
