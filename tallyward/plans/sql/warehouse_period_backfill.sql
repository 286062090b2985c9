SELECT
    month_start,
    count(*) AS row_count,
    coalesce(sum(new_cents), 0) / 100 AS total_volume_usd,
    count(*) FILTER (new_cents >= 100 * $large_transaction_usd_threshold) AS large_transaction_count
FROM (
    SELECT
        month_start,
        CASE
            WHEN month_start IS DISTINCT FROM DATE '2025-06-01' THEN cents
            ELSE try_cast(round_even(amount * r.usd_rate * 100, 0) AS HUGEINT)
        END AS new_cents
    FROM $fact_measures f
    JOIN $fx_rates_refresh r USING (currency)
)
GROUP BY month_start
