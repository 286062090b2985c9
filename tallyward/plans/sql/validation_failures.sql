SELECT check_no, check_name, severity, failing_count FROM $validation_report WHERE NOT passed
