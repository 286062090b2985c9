SELECT
    if(passes, 'PUBLISHED', 'HALTED') AS run_status,
    accounts_reported,
    CASE WHEN passes THEN transactions_compiled END AS transactions_compiled,
    rows_quarantined,
    CASE WHEN passes THEN high_priority_count END AS high_priority_count,
    CASE WHEN passes THEN structuring_flag_count END AS structuring_flag_count
FROM (SELECT *, $may_proceed AS passes FROM $kpi_summary_json)
