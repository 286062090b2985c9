WITH fact AS $fact_measures
SELECT
    'account_summary' AS export_name,
    count(*) AS row_count,
    coalesce(sum(total_cents), 0) / 100 AS total_usd,
    CAST(coalesce(sum(length(client_name)), 0) AS BIGINT) AS text_length
FROM $scored_accounts
UNION ALL
SELECT
    'flagged_transactions', count(*), coalesce(sum(cents), 0) / 100,
    CAST(coalesce(sum(length(concat(client_name, memo))), 0) AS BIGINT)
FROM fact
WHERE is_flagged
UNION ALL
SELECT 'jurisdiction_exposure', count(DISTINCT [jurisdiction]), coalesce(sum(cents), 0) / 100, 0
FROM fact
UNION ALL
SELECT
    'structuring_flags', count(*),
    coalesce(sum(CAST(total_amount_usd * 100 AS HUGEINT)), 0) / 100, 0
FROM $structuring_flags
