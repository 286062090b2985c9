WITH first_run AS $screened_ledger,
retried AS (
    SELECT
        ledger_seq, transaction_id, account_id,
        reason AS original_reason,
        amount * usd_rate * 100 AS cents,
        CASE
            WHEN a.account_id IS NULL THEN 'orphan_account_reference'
            WHEN r.currency IS NULL THEN 'unknown_currency'
            WHEN amount < CAST($min_amount AS DOUBLE) THEN 'non_positive_amount'
            WHEN EXISTS (
                FROM first_run kept
                WHERE kept.reason IS NULL
                    AND kept.transaction_id IS NOT DISTINCT FROM held.transaction_id
            ) THEN 'duplicate_transaction_id'
        END AS defect
    FROM first_run held
    LEFT JOIN $register_merge_updates a USING (account_id)
    LEFT JOIN $fx_rates_refresh r USING (currency)
    WHERE reason IN ('orphan_account_reference', 'unknown_currency')
)
SELECT
    ledger_seq, transaction_id, account_id, original_reason,
    CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN ledger_seq = min(ledger_seq) OVER (PARTITION BY transaction_id, defect) THEN 'released'
        ELSE 'duplicate_transaction_id'
    END AS outcome,
    if(outcome = 'released' AND isfinite(cents), round_even(cents, 0) / 100, NULL) AS amount_usd
FROM retried
