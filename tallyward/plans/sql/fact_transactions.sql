WITH converted AS (
    SELECT
        t.*,
        a.client_name, a.account_type, a.jurisdiction, a.risk_rating, a.kyc_status,
        CASE WHEN NOT isnan(r.usd_rate) THEN r.usd_rate END AS usd_rate,
        CASE
            WHEN isfinite(t.amount * r.usd_rate * 100)
                THEN round_even(t.amount * r.usd_rate * 100, 0) / 100
        END AS amount_usd
    FROM $clean_transactions t
    JOIN accounts a ON a.account_id IS NOT DISTINCT FROM t.account_id
    JOIN fx_rates r ON r.currency IS NOT DISTINCT FROM t.currency
)
SELECT
    *,
    coalesce(amount_usd >= $large_transaction_usd_threshold, false) AS is_large_transaction,
    coalesce(counterparty_country IN $high_risk_jurisdictions, false) AS is_high_risk_counterparty,
    coalesce(jurisdiction IN $high_risk_jurisdictions, false) AS is_high_risk_jurisdiction_account
FROM converted
