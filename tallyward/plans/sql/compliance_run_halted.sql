WITH accounts AS (FROM legacy_accounts)
SELECT check_no, check_name, severity, failing_count, severity = 'CRITICAL' AS halts_run
FROM $validation_after_quarantine
WHERE NOT passed
UNION ALL
-- The legacy register has no column called jurisdiction.
SELECT 1, 'required_columns[accounts]', 'CRITICAL', 1, true
