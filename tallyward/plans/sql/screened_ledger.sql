-- Every ledger row with the first quarantine rule that it breaks, if any.
WITH judged AS (
    SELECT
        * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount),
        CASE
            WHEN NOT EXISTS (FROM accounts a WHERE a.account_id IS NOT DISTINCT FROM l.account_id)
                THEN 'orphan_account_reference'
            WHEN NOT EXISTS (FROM fx_rates r WHERE r.currency IS NOT DISTINCT FROM l.currency)
                THEN 'unknown_currency'
            WHEN l.amount < CAST($min_amount AS DOUBLE) THEN 'non_positive_amount'
        END AS defect
    FROM ledger l
)
SELECT
    * EXCLUDE (defect),
    CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN row_number() OVER (PARTITION BY transaction_id, defect ORDER BY ledger_seq) > 1
            THEN 'duplicate_transaction_id'
    END AS reason
FROM judged
