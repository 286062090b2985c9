-- Every delivered line with its fields, which are null unless it is a valid RFC 4180 record.
WITH delivered AS (
    SELECT
        'accounts_csv' AS source_table, *,
        ['account_id', 'client_name', 'risk_rating', 'jurisdiction'] AS required
    FROM accounts_csv
    UNION ALL
    SELECT 'ledger_csv', *, ['transaction_id', 'account_id', 'amount', 'currency', 'timestamp']
    FROM ledger_csv
    UNION ALL
    SELECT 'fx_csv', *, ['currency', 'usd_rate'] FROM fx_csv
),
terminated AS (
    SELECT
        *,
        line_id = min(line_id) OVER (PARTITION BY source_table, file_name) AS is_header,
        if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) || ',' AS text
    FROM delivered
)
SELECT
    * EXCLUDE (text),
    CASE WHEN regexp_full_match(text, '(("([^"]|"")*"|[^",\r\n]*),)+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text, '("([^"]|"")*"|[^",\r\n]*),', 1)
    ] END AS fields
FROM terminated
