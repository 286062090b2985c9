SELECT
    month_start, jurisdiction,
    count(*) FILTER (NOT is_late) AS reported_rows,
    coalesce(sum(cents) FILTER (NOT is_late), 0) / 100 AS reported_volume_usd,
    count(*) FILTER (is_late) AS late_rows,
    coalesce(sum(cents) FILTER (is_late), 0) / 100 AS late_volume_usd,
    coalesce(sum(cents), 0) / 100 AS restated_volume_usd,
    count(*) FILTER (is_late AND is_large_transaction) AS late_large_count
FROM (SELECT *, received_at >= month_start + INTERVAL 1 MONTH AS is_late FROM $fact_measures)
GROUP BY ALL
HAVING bool_or(is_late)
