WITH period_rows AS (
    SELECT * REPLACE (amount_usd >= period AS is_large_transaction)
    FROM (SELECT *, unnest([3000, 5000, 10000, 25000]) AS period FROM $fact_measures)
),
hits AS (
    SELECT DISTINCT account_id, period, true AS is_hit
    FROM period_rows
    WHERE txn_time IS NOT NULL AND amount_usd < period
    QUALIFY $structuring_txn_count_threshold <= count(*) OVER (
        PARTITION BY account_id, period ORDER BY epoch_us(txn_time)
        RANGE BETWEEN $structuring_window_days * 86400000000 - 1 PRECEDING AND CURRENT ROW
    )
)
SELECT
    period AS threshold_usd,
    CAST(coalesce(sum(large_transaction_count), 0) AS BIGINT) AS large_transaction_count,
    count(*) FILTER (compliance_priority = 'LOW') AS low_accounts,
    count(*) FILTER (compliance_priority = 'MEDIUM') AS medium_accounts,
    count(*) FILTER (compliance_priority = 'HIGH') AS high_accounts,
    count(is_hit) AS structuring_flag_count
FROM (SELECT unnest([3000, 5000, 10000, 25000]) AS period) thresholds
LEFT JOIN $scored_periods s USING (period)
LEFT JOIN hits USING (period, account_id)
GROUP BY period
