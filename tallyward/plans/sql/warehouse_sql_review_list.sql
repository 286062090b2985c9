SELECT
    account_id, s.client_name, onboarding_date, compliance_priority, total_volume_usd, window_end,
    count(DISTINCT counterparty_country) FILTER (is_high_risk_counterparty)
        AS high_risk_country_count,
    max(txn_time) FILTER (is_large_transaction) AS last_large_time
FROM $account_summary s
JOIN accounts USING (account_id)
JOIN $fact_transactions t USING (account_id)
LEFT JOIN $structuring_flags f USING (account_id)
WHERE total_volume_usd >= 50000 AND (compliance_priority = 'HIGH' OR window_end IS NOT NULL)
GROUP BY ALL
