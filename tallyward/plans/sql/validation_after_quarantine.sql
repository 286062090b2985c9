WITH remaining AS $clean_transactions
SELECT * FROM (WITH ledger AS (FROM remaining) FROM $validation_report)
