SELECT
    currency, as_of_date,
    count(DISTINCT quote_id) AS quote_count,
    arg_max(usd_rate, quote_id) FILTER (isfinite(usd_rate) AND usd_rate > 0) AS usd_rate
FROM fx_quotes
GROUP BY ALL
