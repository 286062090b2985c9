WITH scored AS $scored_accounts,
peers AS (
    SELECT
        account_type, risk_rating,
        count(*) AS peer_count,
        list(total_cents ORDER BY total_cents)[(count(*) + 3) // 4] AS q1,
        list(total_cents ORDER BY total_cents)[(3 * count(*) + 3) // 4] AS q3
    FROM scored
    GROUP BY account_type, risk_rating
)
SELECT
    account_id, s.account_type, s.risk_rating, compliance_priority, total_volume_usd, peer_count,
    q1 / 100 AS peer_q1_usd,
    q3 / 100 AS peer_q3_usd,
    (q3 + 3 * (q3 - q1)) / 100 AS fence_usd
FROM scored s
JOIN peers p
    ON p.account_type IS NOT DISTINCT FROM s.account_type
    AND p.risk_rating IS NOT DISTINCT FROM s.risk_rating
WHERE total_cents > q3 + 3 * (q3 - q1)
