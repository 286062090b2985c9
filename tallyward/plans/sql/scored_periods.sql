-- Figures, points and priority per account and period of the enclosing query's `period_rows`.
SELECT
    *,
    large_transaction_count / greatest(transaction_count, 1) AS large_rate,
    high_risk_counterparty_count / greatest(transaction_count, 1) AS high_risk_rate,
    CASE WHEN risk_rating = 'HIGH' THEN 3 ELSE 0 END AS rating_points,
    CASE WHEN large_rate >= 0.15 THEN 2 ELSE 0 END AS large_points,
    CASE WHEN high_risk_rate >= 0.15 THEN 2 ELSE 0 END AS counterparty_points,
    CASE WHEN kyc_status = 'VERIFIED' THEN 0 ELSE 1 END AS kyc_points,
    rating_points + large_points + counterparty_points + kyc_points AS score,
    CASE WHEN score = 0 THEN 1 WHEN score <= 2 THEN 2 ELSE 3 END AS band,
    ['LOW', 'MEDIUM', 'HIGH'][band] AS compliance_priority
FROM (
    SELECT
        account_id, period, client_name, account_type, jurisdiction, risk_rating, kyc_status,
        count(transaction_id) AS transaction_count,
        coalesce(sum(cents), 0) AS total_cents,
        total_cents / 100 AS total_volume_usd,
        round_even(sum(cents) / 100 / count(cents) * 100, 0) / 100 AS avg_transaction_usd,
        max(amount_usd) AS max_transaction_usd,
        count(*) FILTER (is_large_transaction) AS large_transaction_count,
        count(*) FILTER (is_high_risk_counterparty) AS high_risk_counterparty_count,
        max(ledger_seq) AS last_ledger_seq,
        max(txn_time) AS last_txn_time
    FROM period_rows
    WHERE account_id IS NOT NULL
    GROUP BY account_id, period, client_name, account_type, jurisdiction, risk_rating, kyc_status
)
