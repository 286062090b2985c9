WITH RECURSIVE edges AS $neighbours,
reached (account_id, hops, nearest_account_id) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id
    FROM accounts
    WHERE risk_rating = 'HIGH' OR jurisdiction IN $high_risk_jurisdictions
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_account_id)
    FROM reached
    JOIN edges USING (account_id)
    WHERE neighbour NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT account_id, hops, nearest_account_id FROM accounts LEFT JOIN reached USING (account_id)
