-- Each link between registered accounts, in both directions.
SELECT DISTINCT
    unnest([account_id, linked_account_id]) AS account_id,
    unnest([linked_account_id, account_id]) AS neighbour
FROM account_links l
WHERE l.account_id IN (SELECT account_id FROM accounts)
    AND l.linked_account_id IN (SELECT account_id FROM accounts)
