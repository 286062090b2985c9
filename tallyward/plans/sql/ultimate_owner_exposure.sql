WITH RECURSIVE owned AS (
    SELECT account_id, arg_max(linked_account_id, link_id) AS owner_id
    FROM account_links
    WHERE link_type = 'OWNED_BY'
        AND account_id <> linked_account_id
        AND account_id IN (SELECT account_id FROM accounts)
        AND linked_account_id IN (SELECT account_id FROM accounts)
    GROUP BY account_id
),
above (account_id, owner_id) AS (
    FROM owned
    UNION
    SELECT above.account_id, owned.owner_id
    FROM above
    JOIN owned ON owned.account_id = above.owner_id
),
on_cycle AS (SELECT account_id FROM above WHERE account_id = owner_id),
tops AS (
    SELECT account_id, min(owner_id) AS top_id
    FROM above
    WHERE owner_id NOT IN (SELECT account_id FROM owned) OR owner_id IN (FROM on_cycle)
    GROUP BY account_id
)
SELECT
    coalesce(top_id, account_id) AS ultimate_owner_id,
    bool_or(account_id IN (FROM on_cycle)) AS in_cycle,
    count(*) AS account_count,
    coalesce(sum(total_cents), 0) / 100 AS total_volume_usd,
    count(*) FILTER (compliance_priority = 'HIGH') AS high_priority_count
FROM accounts
LEFT JOIN tops USING (account_id)
LEFT JOIN $scored_accounts s USING (account_id)
GROUP BY 1
