WITH days AS $daily_rates
SELECT
    d.*,
    CAST(d.as_of_date - earlier.as_of_date AS INT) AS gap_days,
    d.usd_rate / earlier.usd_rate AS rate_ratio,
    CASE
        WHEN d.usd_rate IS NULL THEN 'unusable'
        WHEN rate_ratio > 1.25 OR rate_ratio < 0.8 THEN 'jump'
        WHEN gap_days > 4 THEN 'gap'
        ELSE 'ok'
    END AS finding
FROM days d
ASOF LEFT JOIN (FROM days WHERE usd_rate IS NOT NULL) earlier
    ON earlier.currency = d.currency AND d.as_of_date > earlier.as_of_date
