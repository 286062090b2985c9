SELECT
    account_id, window_end,
    row_number() OVER (PARTITION BY account_id ORDER BY txn_time, ledger_seq) AS item_no,
    ledger_seq, transaction_id, txn_time, transaction_type, counterparty_country, amount_usd
FROM $structuring_flags f
JOIN $structuring_candidates c USING (account_id)
WHERE txn_time > window_end - to_days($structuring_window_days) AND txn_time <= window_end
