SELECT
    'dim_accounts' AS table_name,
    count(*) AS row_count,
    count(DISTINCT account_id) AS account_count,
    CAST(NULL AS DOUBLE) AS total_usd
FROM accounts
UNION ALL
SELECT 'fact_transactions', count(*), count(DISTINCT account_id), coalesce(sum(cents), 0) / 100
FROM $fact_measures
UNION ALL
SELECT 'account_summary', count(*), count(DISTINCT account_id), coalesce(sum(total_cents), 0) / 100
FROM $scored_accounts
UNION ALL
SELECT
    'structuring_flags', count(*), count(DISTINCT account_id),
    coalesce(sum(CAST(total_amount_usd * 100 AS HUGEINT)), 0) / 100
FROM $structuring_flags
