SELECT ledger_seq, transaction_id, account_id, txn_time, received_at
FROM $screened_ledger
WHERE reason = 'orphan_account_reference'
