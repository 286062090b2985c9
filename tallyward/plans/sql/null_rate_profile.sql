WITH cells AS (
    SELECT 'accounts' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM accounts
    UNION ALL BY NAME
    SELECT 'legacy_accounts' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM legacy_accounts
    UNION ALL BY NAME
    SELECT 'ledger' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM ledger)
    UNION ALL BY NAME
    SELECT 'fx_rates' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(isnan(usd_rate), NULL, usd_rate) AS usd_rate) FROM fx_rates)
)
SELECT
    table_name, column_name, row_count,
    row_count - filled AS null_count,
    null_count / nullif(row_count, 0) AS null_rate,
    coalesce(null_rate <= $max_null_rate, false) AS passed
FROM (
    UNPIVOT cells ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled
)
