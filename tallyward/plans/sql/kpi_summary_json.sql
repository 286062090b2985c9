SELECT
    (SELECT count(*) FROM accounts) AS accounts_reported,
    count(*) AS transactions_compiled,
    (SELECT count(*) FROM $quarantined_transactions) AS rows_quarantined,
    count(*) FILTER (is_flagged) AS flagged_transaction_count,
    (SELECT count(*) FROM $high_priority_accounts) AS high_priority_count,
    (SELECT count(*) FROM $structuring_flags) AS structuring_flag_count,
    coalesce(sum(cents), 0) / 100 AS total_volume_usd
FROM $fact_measures
