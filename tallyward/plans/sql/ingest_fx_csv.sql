SELECT
    line_id, file_name,
    cell['currency'] AS currency,
    number_value AS usd_rate,
    CAST(time_value AS DATE) AS as_of_date
FROM $csv_records
WHERE source_table = 'fx_csv' AND reason IS NULL
