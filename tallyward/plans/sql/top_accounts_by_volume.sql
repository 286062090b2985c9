SELECT
    CAST(row_number() OVER (ORDER BY total_cents DESC, account_id) AS INT) AS volume_rank,
    account_id, client_name, risk_rating, total_volume_usd, compliance_priority
FROM $scored_accounts
ORDER BY volume_rank
LIMIT 5
