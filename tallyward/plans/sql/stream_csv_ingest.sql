SELECT
    file_name,
    count(line_id) - count(reason) AS accepted_rows,
    count(reason) AS rejected_rows,
    min(time_value) FILTER (reason IS NULL) AS first_txn_time,
    max(time_value) FILTER (reason IS NULL) AS last_txn_time
FROM $csv_headers headers
LEFT JOIN $csv_records records USING (source_table, file_name)
WHERE source_table = 'ledger_csv'
GROUP BY file_name
