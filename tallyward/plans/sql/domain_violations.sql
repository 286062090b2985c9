WITH registers AS (
    SELECT 'accounts' AS table_name, risk_rating, account_type, kyc_status FROM accounts
    UNION ALL
    SELECT 'legacy_accounts', risk_rating, account_type, kyc_status FROM legacy_accounts
),
coded (table_name, column_name, bad_value, allowed) AS (
    SELECT table_name, 'risk_rating', risk_rating, $valid_risk_ratings FROM registers
    UNION ALL
    SELECT
        table_name, 'account_type', account_type,
        ['RETAIL', 'COMMERCIAL', 'INSTITUTIONAL', 'CORRESPONDENT']
    FROM registers
    UNION ALL
    SELECT table_name, 'kyc_status', kyc_status, ['VERIFIED', 'PENDING_REVIEW', 'EXPIRED']
    FROM registers
    UNION ALL
    SELECT
        'ledger', 'transaction_type', transaction_type,
        ['WIRE', 'ACH', 'CARD', 'CASH_EQUIVALENT', 'SECURITIES_SETTLEMENT']
    FROM ledger
)
SELECT table_name, column_name, bad_value, count(*) AS row_count
FROM coded
WHERE NOT coalesce(list_contains(allowed, bad_value), false)
GROUP BY ALL
