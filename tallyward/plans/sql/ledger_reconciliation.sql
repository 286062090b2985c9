WITH amounts AS (
    SELECT
        l.currency, reason, t.cents AS usd_cents,
        try_cast(round_even(l.amount * 100, 0) AS HUGEINT) AS own_cents
    FROM $screened_ledger l
    LEFT JOIN $fact_measures t USING (ledger_seq)
)
SELECT
    currency,
    count(*) AS raw_rows,
    count(*) - count(reason) AS fact_rows,
    count(reason) AS quarantined_rows,
    coalesce(sum(own_cents), 0) / 100 AS raw_amount,
    coalesce(sum(own_cents) FILTER (reason IS NULL), 0) / 100 AS fact_amount,
    coalesce(sum(own_cents) FILTER (reason IS NOT NULL), 0) / 100 AS quarantined_amount,
    coalesce(sum(usd_cents), 0) / 100 AS fact_volume_usd
FROM amounts
GROUP BY currency
