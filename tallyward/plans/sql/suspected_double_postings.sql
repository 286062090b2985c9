SELECT
    ledger_seq, transaction_id, account_id, txn_time, amount_usd,
    lag(ledger_seq) OVER alike AS previous_seq,
    (epoch_us(txn_time) - epoch_us(lag(txn_time) OVER alike)) / 1000000 AS gap_seconds
FROM $fact_transactions
WHERE txn_time IS NOT NULL AND amount IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_id, amount, currency, transaction_type, counterparty_country
    ORDER BY txn_time, ledger_seq
)
QUALIFY gap_seconds <= 120
