SELECT source_table, line_id, file_name, line_text, reason
FROM $csv_records
WHERE reason IS NOT NULL
