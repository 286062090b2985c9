SELECT
    account_id,
    arg_min(client_name, record_seq) AS client_name,
    arg_min(account_type, record_seq) AS account_type,
    arg_min(domicile, record_seq) AS jurisdiction,
    arg_min(risk_rating, record_seq) AS risk_rating,
    arg_min(onboarding_date, record_seq) AS onboarding_date,
    arg_min(kyc_status, record_seq) AS kyc_status,
    count(*) AS record_count,
    1 < greatest(
        count(DISTINCT client_name), count(DISTINCT account_type), count(DISTINCT domicile),
        count(DISTINCT risk_rating), count(DISTINCT onboarding_date), count(DISTINCT kyc_status)
    ) AS has_conflict
FROM legacy_accounts
WHERE account_id IS NOT NULL
GROUP BY account_id
