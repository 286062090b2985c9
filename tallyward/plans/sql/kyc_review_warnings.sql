SELECT
    account_id, a.client_name, a.risk_rating, a.kyc_status,
    CASE
        WHEN a.kyc_status = 'PENDING_REVIEW' THEN 'kyc_pending'
        WHEN a.kyc_status = 'EXPIRED' THEN 'kyc_expired'
        WHEN a.kyc_status IS NULL THEN 'kyc_missing'
        ELSE 'kyc_unrecognized'
    END AS warning,
    coalesce(s.transaction_count, 0) AS transaction_count,
    coalesce(s.total_volume_usd, 0) AS total_volume_usd,
    s.last_txn_time
FROM accounts a
LEFT JOIN $scored_accounts s USING (account_id)
WHERE a.kyc_status IS DISTINCT FROM 'VERIFIED'
