SELECT
    CAST(received_at AS DATE) AS received_date,
    count(*) AS row_count,
    count(*) - count(a.account_id) AS orphan_rows,
    count(*) - count(r.currency) AS unknown_currency_rows,
    count(*) FILTER (amount < CAST($min_amount AS DOUBLE)) AS low_amount_rows,
    count(*) FILTER (copy_no > 1) AS repeated_id_rows,
    count(*) FILTER (received_at > txn_time + INTERVAL 24 HOURS) AS late_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ledger_seq) AS copy_no
    FROM ledger
) l
LEFT JOIN accounts a USING (account_id)
LEFT JOIN fx_rates r USING (currency)
GROUP BY ALL
