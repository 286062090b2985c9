WITH period_rows AS (SELECT *, 'all' AS period FROM $fact_measures)
SELECT * FROM $scored_periods
