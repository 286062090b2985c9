WITH compared AS (
    SELECT
        account_id,
        concat_ws(
            ',',
            CASE WHEN a.client_name IS DISTINCT FROM l.client_name THEN 'client_name' END,
            CASE WHEN a.account_type IS DISTINCT FROM l.account_type THEN 'account_type' END,
            CASE WHEN a.jurisdiction IS DISTINCT FROM l.jurisdiction THEN 'jurisdiction' END,
            CASE WHEN a.risk_rating IS DISTINCT FROM l.risk_rating THEN 'risk_rating' END,
            CASE WHEN a.onboarding_date IS DISTINCT FROM l.onboarding_date THEN 'onboarding_date'
            END,
            CASE WHEN a.kyc_status IS DISTINCT FROM l.kyc_status THEN 'kyc_status' END
        ) AS differences,
        CASE
            WHEN l.account_id IS NULL THEN 'only_current'
            WHEN a.account_id IS NULL THEN 'only_legacy'
            WHEN differences = '' THEN 'equal'
            ELSE 'different'
        END AS outcome
    FROM accounts a
    FULL JOIN $register_consolidation l USING (account_id)
)
SELECT account_id, outcome, if(outcome = 'different', differences, NULL) AS differing_columns
FROM compared
