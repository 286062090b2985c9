SELECT
    source_table, file_name,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len(missing) AS failing_count,
    len(missing) = 0 AS passed,
    count(*) FILTER (NOT is_header AND line_text <> '') AS record_count
FROM $csv_fields lines
JOIN $csv_headers headers USING (source_table, file_name)
GROUP BY ALL
