SELECT
    CAST(year(onboarding_date) AS INT) AS onboarding_year,
    count(DISTINCT a.account_id) AS account_count,
    count(DISTINCT s.account_id) AS active_accounts,
    count(DISTINCT s.account_id) FILTER (compliance_priority = 'HIGH') AS high_priority_count,
    count(DISTINCT f.account_id) AS structuring_flag_count,
    count(*) FILTER (transaction_type = 'CASH_EQUIVALENT') AS cash_transaction_count
FROM accounts a
LEFT JOIN $account_summary s USING (account_id)
LEFT JOIN $structuring_flags f USING (account_id)
LEFT JOIN $fact_transactions t USING (account_id)
GROUP BY ALL
