SELECT *
FROM $fact_transactions
WHERE is_large_transaction OR is_high_risk_counterparty OR is_high_risk_jurisdiction_account
