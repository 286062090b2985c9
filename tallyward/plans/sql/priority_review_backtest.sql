SELECT
    *,
    escalated_count / nullif(reviewed_count, 0) AS escalation_rate,
    escalated_count / nullif(sum(escalated_count) OVER (), 0) AS share_of_escalations
FROM (
    SELECT
        compliance_priority,
        window_end IS NOT NULL AS has_structuring_flag,
        count(*) AS account_count,
        count(escalated) AS reviewed_count,
        count(*) FILTER (escalated) AS escalated_count
    FROM $scored_accounts s
    LEFT JOIN $structuring_flags f USING (account_id)
    LEFT JOIN $latest_decisions d USING (account_id)
    GROUP BY ALL
)
