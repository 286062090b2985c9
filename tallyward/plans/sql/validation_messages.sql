SELECT
    check_no,
    CASE WHEN passed THEN 'PASS' ELSE 'FAIL (' || n || ' rows)' END AS status,
    CASE check_no
        WHEN 4 THEN n || ' duplicate values in ''account_id'''
        WHEN 5 THEN n || ' duplicate values in ''transaction_id'''
        WHEN 6 THEN n || ' transactions reference a nonexistent account_id'
        WHEN 7 THEN n || ' transactions use a currency with no FX rate on file'
        WHEN 8 THEN n || ' transactions have amount < $min_amount'
        WHEN 9 THEN n || ' rows have a ''risk_rating'' value outside ['''
            || array_to_string($valid_risk_ratings, ''', ''') || ''']'
        WHEN 10 THEN printf(
            'null rate %s%% (threshold %.2f%%)',
            coalesce(printf('%.2f', round_even(n * 10000 / nullif(total, 0), 0) / 100), 'nan'),
            100 * CAST($max_null_rate AS DOUBLE)
        )
        ELSE 'all required columns present'
    END AS detail,
    CASE WHEN bool_and(passed OR severity = 'WARNING') OVER () THEN 'VALID' ELSE 'INVALID' END
        AS verdict
FROM (
    SELECT *, failing_count AS n, (SELECT count(*) FROM accounts) AS total FROM $validation_report
)
