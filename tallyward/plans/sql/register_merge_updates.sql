SELECT
    account_id, client_name, account_type, jurisdiction, risk_rating, onboarding_date, kyc_status,
    update_id AS last_update_id
FROM (SELECT *, false AS is_deleted FROM accounts UNION ALL BY NAME FROM $usable_updates)
QUALIFY NOT is_deleted AND 1 = row_number() OVER (
    PARTITION BY account_id ORDER BY effective_at DESC NULLS LAST, update_id DESC
)
