SELECT
    account_id, transaction_count, total_volume_usd, avg_transaction_usd, max_transaction_usd,
    large_transaction_count, high_risk_counterparty_count, compliance_priority, last_ledger_seq
FROM $scored_accounts
