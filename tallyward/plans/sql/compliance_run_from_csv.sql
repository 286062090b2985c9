WITH accounts AS $ingest_accounts_csv,
fx_rates AS $ingest_fx_csv,
ledger AS (SELECT line_id AS ledger_seq, * FROM $ingest_ledger_csv)
SELECT *
FROM $account_summary
WHERE $may_proceed AND (SELECT count(*) = count(DISTINCT [currency]) FROM fx_rates)
