SELECT
    column_name, missing_value,
    count(*) AS row_count,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM (
    SELECT 'account_id' AS column_name, account_id AS missing_value, received_at
    FROM ledger ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'currency', currency, received_at
    FROM ledger ANTI JOIN fx_rates USING (currency)
)
GROUP BY ALL
