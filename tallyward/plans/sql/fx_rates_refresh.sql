WITH best AS (
    SELECT currency, arg_max(usd_rate, as_of_date) AS quoted_rate, max(as_of_date) AS quote_date
    FROM $daily_rates
    WHERE usd_rate IS NOT NULL
    GROUP BY currency
),
judged AS (
    SELECT
        *,
        CASE
            WHEN fx_rates.currency IS NULL THEN 'inserted'
            WHEN quote_date IS NULL THEN 'kept'
            WHEN quote_date > as_of_date OR as_of_date IS NULL THEN 'updated'
            WHEN usd_rate IS NULL OR isnan(usd_rate) THEN 'updated'
            ELSE 'kept'
        END AS outcome
    FROM fx_rates
    FULL JOIN best USING (currency)
)
SELECT
    currency,
    if(outcome = 'kept', if(isnan(usd_rate), NULL, usd_rate), quoted_rate) AS usd_rate,
    if(outcome = 'kept', as_of_date, quote_date) AS as_of_date,
    outcome
FROM judged
