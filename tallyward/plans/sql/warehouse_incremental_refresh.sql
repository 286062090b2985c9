-- Each publication equals one run over the deliveries so far, renumbered in their order.
WITH renumbered AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY delivered, ledger_seq) AS ledger_seq)
    FROM (SELECT *, CAST(date_trunc('quarter', received_at) AS DATE) AS delivered FROM ledger)
),
batches AS (SELECT DISTINCT delivered AS batch_start FROM renumbered),
so_far AS (
    WITH ledger AS (FROM renumbered)
    SELECT * FROM $fact_measures fact JOIN batches ON delivered <= batch_start
),
scores AS (
    SELECT
        batch_start,
        3 * CAST(max(risk_rating) = 'HIGH' AS INT)
            + CAST(max(kyc_status) IS DISTINCT FROM 'VERIFIED' AS INT)
            + 2 * CAST(count_if(is_large_transaction)
                / greatest(count(transaction_id), 1) >= 0.15 AS INT)
            + 2 * CAST(count_if(is_high_risk_counterparty)
                / greatest(count(transaction_id), 1) >= 0.15 AS INT) AS score
    FROM so_far
    GROUP BY batch_start, account_id
),
hits AS (
    SELECT batch_start, account_id
    FROM so_far
    WHERE txn_time IS NOT NULL AND amount_usd < $large_transaction_usd_threshold
    QUALIFY $structuring_txn_count_threshold <= count(*) OVER (
        PARTITION BY batch_start, account_id ORDER BY epoch_us(txn_time)
        RANGE BETWEEN $structuring_window_days * 86400000000 - 1 PRECEDING AND CURRENT ROW
    )
),
figures AS (
    SELECT
        batch_start,
        count(ledger_seq) AS transactions_compiled,
        (SELECT count(*) FROM renumbered WHERE delivered <= b.batch_start)
            - count(ledger_seq) AS rows_quarantined,
        count(*) FILTER (is_flagged) AS flagged_transaction_count,
        (SELECT count(*) FROM scores s WHERE s.batch_start = b.batch_start AND score >= 3)
            AS high_priority_count,
        (SELECT count(DISTINCT account_id) FROM hits h WHERE h.batch_start = b.batch_start)
            AS structuring_flag_count,
        coalesce(sum(cents), 0) / 100 AS total_volume_usd
    FROM batches b LEFT JOIN so_far USING (batch_start)
    WHERE $may_proceed
    GROUP BY b.batch_start
)
SELECT
    batch_start,
    if(transactions_compiled IS NULL, 'HALTED', 'PUBLISHED') AS run_status,
    figures.* EXCLUDE (batch_start)
FROM batches LEFT JOIN figures USING (batch_start)
