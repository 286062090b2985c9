SELECT
    ledger_seq, transaction_id, account_id, txn_time, jurisdiction, amount_usd,
    is_large_transaction, is_high_risk_counterparty, is_high_risk_jurisdiction_account
FROM $fact_transactions
