SELECT
    compliance_priority AS rate_priority,
    CASE WHEN presence = 0 THEN 'LOW' WHEN presence <= 2 THEN 'MEDIUM' ELSE 'HIGH' END
        AS presence_priority,
    count(*) AS account_count,
    count(*) / sum(count(*)) OVER () AS account_share
FROM (
    SELECT
        compliance_priority,
        rating_points + kyc_points + 2 * sign(large_transaction_count)
            + 2 * sign(high_risk_counterparty_count) AS presence
    FROM $scored_accounts
)
GROUP BY 1, 2
