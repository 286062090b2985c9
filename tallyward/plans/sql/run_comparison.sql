WITH new_accounts AS $register_merge_updates,
new_rates AS $fx_rates_refresh,
rerun AS (
    WITH accounts AS (FROM new_accounts), fx_rates AS (FROM new_rates) FROM $scored_accounts
)
SELECT
    account_id,
    CASE
        WHEN run.band IS NULL THEN 'added'
        WHEN rerun.band IS NULL THEN 'removed'
        WHEN rerun.band > run.band THEN 'raised'
        ELSE 'lowered'
    END AS change_kind,
    run.compliance_priority AS old_priority,
    rerun.compliance_priority AS new_priority,
    run.total_volume_usd AS old_volume_usd,
    rerun.total_volume_usd AS new_volume_usd
FROM $scored_accounts run
FULL JOIN rerun USING (account_id)
WHERE run.band IS DISTINCT FROM rerun.band
