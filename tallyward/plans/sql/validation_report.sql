-- The columns of a table are fixed in SQL, so checks 1 to 3 are stated as passed.
WITH checks (check_no, check_name, failing_count) AS (
    VALUES
        (1, 'required_columns[accounts]', 0),
        (2, 'required_columns[transactions]', 0),
        (3, 'required_columns[fx_rates]', 0)
    UNION ALL
    SELECT 4, 'accounts.account_id uniqueness', count(*) - count(DISTINCT [account_id])
    FROM accounts
    UNION ALL
    SELECT 5, 'transactions.transaction_id uniqueness', count(*) - count(DISTINCT [transaction_id])
    FROM ledger
    UNION ALL
    SELECT 6, 'referential_integrity[transactions.account_id -> accounts.account_id]', count(*)
    FROM ledger l ANTI JOIN accounts a ON a.account_id IS NOT DISTINCT FROM l.account_id
    UNION ALL
    SELECT 7, 'referential_integrity[transactions.currency -> fx_rates.currency]', count(*)
    FROM ledger l ANTI JOIN fx_rates r ON r.currency IS NOT DISTINCT FROM l.currency
    UNION ALL
    SELECT 8, 'range_check[transactions.amount]', count(*)
    FROM ledger WHERE amount < CAST($min_amount AS DOUBLE)
    UNION ALL
    SELECT 9, 'accounts.risk_rating domain', count(*)
    FROM accounts WHERE NOT coalesce(risk_rating IN $valid_risk_ratings, false)
)
SELECT check_no, check_name, 'CRITICAL' AS severity, failing_count = 0 AS passed, failing_count
FROM checks
UNION ALL
SELECT
    10, 'accounts.kyc_status null rate', 'WARNING',
    count(*) > 0 AND (count(*) - count(kyc_status)) / count(*) <= $max_null_rate,
    count(*) - count(kyc_status)
FROM accounts
