SELECT
    source_table, file_name,
    fields AS header,
    [name FOR name IN required IF NOT coalesce(list_contains(fields, name), false)] AS missing
FROM $csv_fields
WHERE is_header
