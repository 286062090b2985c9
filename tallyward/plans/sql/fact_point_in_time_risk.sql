SELECT
    ledger_seq, t.account_id, txn_time, amount_usd,
    version_no, h.jurisdiction, h.risk_rating, h.kyc_status,
    coalesce(h.jurisdiction IN $high_risk_jurisdictions, false) AS is_high_risk_jurisdiction_account
FROM $fact_transactions t
LEFT JOIN $account_risk_history h
    ON h.account_id = t.account_id
    AND txn_time >= coalesce(valid_from, TIMESTAMP '-infinity')
    AND txn_time < coalesce(valid_to, TIMESTAMP 'infinity')
