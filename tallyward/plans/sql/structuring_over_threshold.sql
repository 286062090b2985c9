SELECT
    account_id,
    count(*) AS window_count,
    min(window_end) AS first_window_end,
    first(window_end ORDER BY total_amount_usd DESC, window_end) AS peak_window_end,
    first(transactions_in_window ORDER BY total_amount_usd DESC, window_end) AS peak_transactions,
    max(total_amount_usd) AS peak_amount_usd
FROM $structuring_hits
WHERE total_amount_usd >= $large_transaction_usd_threshold
GROUP BY account_id
