WITH RECURSIVE edges AS $neighbours,
reached (account_id, origin) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (account_id) WHERE origin < neighbour
)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY account_id
