SELECT
    CASE reason
        WHEN 'orphan_account_reference' THEN 1
        WHEN 'unknown_currency' THEN 2
        WHEN 'non_positive_amount' THEN 3
        ELSE 4
    END AS rule_no,
    reason,
    count(*) AS row_count
FROM $quarantined_transactions
GROUP BY reason
ORDER BY rule_no
