SELECT
    transaction_id,
    count(*) - 1 AS surplus_rows,
    min(ledger_seq) AS first_seq,
    max(ledger_seq) AS last_seq,
    count(DISTINCT (
        account_id, txn_time, CASE WHEN NOT isnan(amount) THEN amount END, currency,
        transaction_type, counterparty_country
    )) AS version_count,
    version_count > 1 AS is_conflicting
FROM ledger
GROUP BY transaction_id
HAVING count(*) > 1
