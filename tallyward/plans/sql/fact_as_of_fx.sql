WITH dated AS (FROM $fact_measures WHERE txn_date IS NOT NULL),
quoted AS (
    SELECT ledger_seq, q.as_of_date AS quote_date, q.usd_rate AS market_rate
    FROM dated t
    ASOF JOIN (FROM $daily_rates WHERE usd_rate IS NOT NULL) q
        ON q.currency = t.currency AND t.txn_date >= q.as_of_date
)
SELECT
    ledger_seq, currency, amount_usd, quote_date, market_rate,
    CASE
        WHEN isfinite(amount * market_rate * 100)
            THEN round_even(amount * market_rate * 100, 0) / 100
    END AS market_amount_usd,
    amount_usd IS NOT NULL AND market_amount_usd IS NOT NULL
        AND is_large_transaction <> (market_amount_usd >= $large_transaction_usd_threshold)
        AS crosses_threshold
FROM $fact_transactions t
LEFT JOIN quoted USING (ledger_seq)
