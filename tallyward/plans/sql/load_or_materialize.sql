SELECT * REPLACE (
    nullif(transaction_id, '') AS transaction_id,
    nullif(account_id, '') AS account_id,
    if(isnan(amount), NULL, amount) AS amount,
    nullif(currency, '') AS currency,
    nullif(transaction_type, '') AS transaction_type,
    nullif(counterparty_country, '') AS counterparty_country,
    nullif(memo, '') AS memo
)
FROM ledger
