-- Every record with its values by header name, and the reason why it is rejected, if it is.
WITH named AS (
    SELECT
        *,
        map_from_entries([
            (name, nullif(fields[list_position(header, name)], ''))
            FOR name IN list_distinct(header)
        ]) AS cell,
        CASE source_table
            WHEN 'ledger_csv' THEN cell['timestamp']
            WHEN 'accounts_csv' THEN cell['onboarding_date'] || ' 00:00:00'
            ELSE cell['as_of_date'] || ' 00:00:00'
        END AS time_text,
        CASE source_table WHEN 'ledger_csv' THEN cell['amount'] WHEN 'fx_csv' THEN cell['usd_rate']
        END AS number_text
    FROM $csv_fields lines
    JOIN $csv_headers headers USING (source_table, file_name)
    WHERE NOT is_header AND line_text <> ''
)
SELECT
    source_table, line_id, file_name, line_text, cell,
    try_cast(time_text AS TIMESTAMP) AS time_value,
    try_cast(number_text AS DOUBLE) AS number_value,
    CASE
        WHEN len(missing) > 0 THEN 'missing_required_column'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'malformed_record'
        WHEN time_text IS NOT NULL AND NOT (
            regexp_full_match(time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            AND coalesce(year(time_value) > 0, false)
        ) THEN 'bad_time'
        WHEN NOT regexp_full_match(number_text, '-?\d+(\.\d+)?') THEN 'bad_number'
    END AS reason
FROM named
