-- The fact table with the derived values that most reports add up or group by.
SELECT
    *,
    CAST(amount_usd * 100 AS HUGEINT) AS cents,
    is_large_transaction OR is_high_risk_counterparty OR is_high_risk_jurisdiction_account
        AS is_flagged,
    CAST(txn_time AS DATE) AS txn_date,
    CAST(date_trunc('month', txn_time) AS DATE) AS month_start
FROM $fact_transactions
