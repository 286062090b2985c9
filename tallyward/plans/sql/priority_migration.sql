WITH period_rows AS (
    SELECT *, CAST(date_trunc('quarter', txn_time) AS DATE) AS period
    FROM $fact_measures
    WHERE txn_time IS NOT NULL
)
SELECT
    account_id, period AS quarter_start, transaction_count, total_volume_usd, compliance_priority,
    lag(compliance_priority) OVER quarters AS previous_priority,
    CASE sign(band - lag(band) OVER quarters)
        WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' WHEN 0 THEN 'SAME' ELSE 'NEW'
    END AS movement
FROM $scored_periods
WINDOW quarters AS (PARTITION BY account_id ORDER BY period)
