WITH batched AS (
    SELECT *, CAST(date_trunc('quarter', received_at) AS DATE) AS batch FROM $fact_measures
),
period_rows AS (
    SELECT *
    FROM batched
    JOIN (SELECT DISTINCT account_id, batch AS period FROM batched) touched USING (account_id)
    WHERE batch <= period
)
SELECT
    account_id, transaction_count, total_volume_usd, avg_transaction_usd, max_transaction_usd,
    large_transaction_count, high_risk_counterparty_count, compliance_priority,
    period AS last_batch,
    lag(compliance_priority) OVER (PARTITION BY account_id ORDER BY period) AS previous_priority
FROM $scored_periods
QUALIFY period = max(period) OVER (PARTITION BY account_id)
