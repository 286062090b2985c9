WITH hits AS (
    SELECT
        account_id, window_end,
        window_end - to_days($structuring_window_days) AS window_start,
        lag(window_end) OVER (PARTITION BY account_id ORDER BY window_end) AS hit_before
    FROM $structuring_hits
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (hit_before IS NULL OR hit_before <= window_start)
            OVER (PARTITION BY account_id ORDER BY window_end) AS episode_no
    FROM hits
),
spans AS (
    SELECT account_id, episode_no, min(window_start) AS opens, max(window_end) AS closes
    FROM numbered
    GROUP BY ALL
)
SELECT
    account_id, episode_no,
    min(txn_time) AS episode_start,
    max(txn_time) AS episode_end,
    count(*) AS transaction_count,
    sum(cents) / 100 AS total_amount_usd
FROM spans
JOIN $structuring_candidates c USING (account_id)
WHERE txn_time > opens AND txn_time <= closes
GROUP BY ALL
