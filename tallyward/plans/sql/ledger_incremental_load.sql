-- Loading batch by batch equals one run over a ledger that is renumbered in batch order.
WITH renumbered AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY batch_start, ledger_seq) AS ledger_seq)
    FROM (SELECT *, CAST(date_trunc('quarter', received_at) AS DATE) AS batch_start FROM ledger)
),
outcomes AS (
    WITH ledger AS (FROM renumbered)
    SELECT l.batch_start, reason, cents
    FROM $screened_ledger l
    LEFT JOIN $fact_measures t USING (ledger_seq)
)
SELECT
    batch_start,
    count(*) AS rows_received,
    count(*) FILTER (reason <> 'duplicate_transaction_id') AS rows_invalid,
    count(*) FILTER (reason = 'duplicate_transaction_id') AS rows_duplicate,
    count(*) - count(reason) AS rows_inserted,
    CAST(sum(count(*) - count(reason)) OVER so_far AS BIGINT) AS stored_rows,
    coalesce(sum(sum(cents)) OVER so_far, 0) / 100 AS stored_volume_usd
FROM outcomes
GROUP BY batch_start
WINDOW so_far AS (ORDER BY batch_start)
