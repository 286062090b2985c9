-- One row per account and time whose window holds enough candidates.
SELECT DISTINCT account_id, txn_time AS window_end, transactions_in_window, total_amount_usd
FROM $rolling_activity
WHERE is_hit
