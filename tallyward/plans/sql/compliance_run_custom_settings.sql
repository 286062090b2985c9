SELECT
    account_id, transaction_count, total_volume_usd, large_transaction_count,
    high_risk_counterparty_count, compliance_priority, window_end, transactions_in_window
FROM $account_summary s
LEFT JOIN $structuring_flags f USING (account_id)
WHERE $may_proceed
