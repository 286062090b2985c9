SELECT
    array_to_string(
        [
            translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR word IN string_split(a.client_name, ' ') IF word <> ''
        ],
        ' '
    ) AS client_key,
    count(*) AS account_count,
    count(band) AS active_accounts,
    CAST(coalesce(sum(transaction_count), 0) AS BIGINT) AS transaction_count,
    coalesce(sum(total_cents), 0) / 100 AS total_volume_usd,
    CAST(coalesce(sum(large_transaction_count), 0) AS BIGINT) AS large_transaction_count,
    arg_max(compliance_priority, band) AS highest_priority
FROM accounts a
LEFT JOIN $scored_accounts s USING (account_id)
WHERE replace(a.client_name, ' ', '') <> ''
GROUP BY 1
