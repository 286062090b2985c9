SELECT * FROM $screened_ledger WHERE reason IS NOT NULL
