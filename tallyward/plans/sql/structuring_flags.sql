SELECT *
FROM $structuring_hits
QUALIFY window_end = min(window_end) OVER (PARTITION BY account_id)
