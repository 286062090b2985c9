SELECT table_name AS output_name, row_count, row_count AS distinct_keys
FROM $warehouse_publish
WHERE $may_proceed
UNION ALL
SELECT 'quarantined_transactions', count(*), count(*) FROM $quarantined_transactions
