SELECT
    *,
    total_volume_usd / nullif(sum(CAST(total_volume_usd * 100 AS HUGEINT)) OVER origin / 100, 0)
        AS volume_share,
    CAST(rank() OVER (origin ORDER BY total_volume_usd DESC) AS INT) AS volume_rank,
    list_has_any([jurisdiction, counterparty_country], $high_risk_jurisdictions) AS is_high_risk
FROM (
    SELECT
        jurisdiction, counterparty_country,
        count(*) AS row_count,
        count(DISTINCT account_id) AS account_count,
        coalesce(sum(cents), 0) / 100 AS total_volume_usd
    FROM $fact_measures
    GROUP BY ALL
)
WINDOW origin AS (PARTITION BY jurisdiction)
