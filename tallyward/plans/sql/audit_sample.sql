SELECT
    transaction_type, is_flagged,
    CAST(row_number() OVER (stratum ORDER BY ticket, ledger_seq) AS INT) AS draw_no,
    ledger_seq, transaction_id, account_id, amount_usd,
    count(*) OVER stratum AS stratum_rows
FROM (SELECT *, sha256(concat('audit:', transaction_id)) AS ticket FROM $fact_measures)
WINDOW stratum AS (PARTITION BY transaction_type, is_flagged)
QUALIFY draw_no <= 25
