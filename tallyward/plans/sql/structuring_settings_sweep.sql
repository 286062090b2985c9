WITH lengths AS (SELECT unnest([1, 3, 7]) AS window_days),
counted AS (
    SELECT
        account_id, window_days,
        count(*) OVER (
            PARTITION BY account_id, window_days ORDER BY epoch_us(txn_time)
            RANGE BETWEEN window_days * 86400000000 - 1 PRECEDING AND CURRENT ROW
        ) AS in_window
    FROM (SELECT *, unnest([1, 3, 7]) AS window_days FROM $structuring_candidates)
)
SELECT
    grid.window_days, count_threshold,
    count(account_id) AS hit_count,
    count(DISTINCT account_id) AS flagged_accounts
FROM (SELECT window_days, unnest([3, 5, 10]) AS count_threshold FROM lengths) grid
LEFT JOIN counted ON counted.window_days = grid.window_days AND in_window >= count_threshold
GROUP BY ALL
