SELECT
    account_id,
    row_number() OVER statement AS line_no,
    ledger_seq, transaction_id, txn_time, transaction_type, amount_usd,
    coalesce(sum(cents) OVER statement, 0) / 100 AS running_total_usd
FROM $fact_measures
WHERE account_id IN (SELECT account_id FROM account_reviews WHERE escalated IS NULL)
WINDOW statement AS (PARTITION BY account_id ORDER BY txn_time NULLS LAST, ledger_seq)
