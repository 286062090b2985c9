SELECT *, transactions_in_window >= $structuring_txn_count_threshold AS is_hit
FROM (
    SELECT
        ledger_seq, account_id, txn_time, amount_usd,
        count(*) OVER recent AS transactions_in_window,
        sum(cents) OVER recent / 100 AS total_amount_usd
    FROM $structuring_candidates
    WINDOW recent AS (
        PARTITION BY account_id ORDER BY epoch_us(txn_time)
        RANGE BETWEEN $structuring_window_days * 86400000000 - 1 PRECEDING AND CURRENT ROW
    )
)
