SELECT
    check_no, raw.check_name, raw.severity,
    raw.failing_count AS raw_failing_count,
    raw.passed AS raw_passed,
    clean.failing_count AS clean_failing_count,
    clean.passed AS clean_passed,
    $may_proceed AS may_proceed
FROM $validation_report raw
JOIN $validation_after_quarantine clean USING (check_no)
