SELECT * EXCLUDE (reason) FROM $screened_ledger WHERE reason IS NULL
