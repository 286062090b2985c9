SELECT
    line_id, file_name,
    cell['account_id'] AS account_id,
    cell['client_name'] AS client_name,
    cell['account_type'] AS account_type,
    cell['jurisdiction'] AS jurisdiction,
    cell['risk_rating'] AS risk_rating,
    CAST(time_value AS DATE) AS onboarding_date,
    cell['kyc_status'] AS kyc_status
FROM $csv_records
WHERE source_table = 'accounts_csv' AND reason IS NULL
