WITH windows AS (
    SELECT DISTINCT
        group_id, group_size,
        txn_time AS window_end,
        count(*) OVER recent AS transactions_in_window,
        count(DISTINCT account_id) OVER recent AS accounts_in_window,
        sum(cents) OVER recent / 100 AS total_amount_usd
    FROM $structuring_candidates c
    JOIN $linked_account_groups g USING (account_id)
    WINDOW recent AS (
        PARTITION BY group_id ORDER BY epoch_us(txn_time)
        RANGE BETWEEN $structuring_window_days * 86400000000 - 1 PRECEDING AND CURRENT ROW
    )
)
SELECT *
FROM windows
WHERE transactions_in_window >= $structuring_txn_count_threshold
    AND accounts_in_window >= 2
    AND total_amount_usd >= $large_transaction_usd_threshold
QUALIFY window_end = min(window_end) OVER (PARTITION BY group_id)
