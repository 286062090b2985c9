SELECT
    account_id, client_name, total_volume_usd, large_rate, high_risk_rate,
    rating_points, large_points, counterparty_points, kyc_points, score
FROM $scored_accounts
