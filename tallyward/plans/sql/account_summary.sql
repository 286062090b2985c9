SELECT
    account_id, client_name, account_type, jurisdiction, risk_rating, kyc_status,
    transaction_count, total_volume_usd, avg_transaction_usd, max_transaction_usd,
    large_transaction_count, high_risk_counterparty_count, compliance_priority
FROM $scored_accounts
ORDER BY total_volume_usd DESC, account_id
