SELECT *
FROM $fact_measures
WHERE txn_time IS NOT NULL AND amount_usd < $large_transaction_usd_threshold
