SELECT
    line_id, file_name,
    cell['transaction_id'] AS transaction_id,
    cell['account_id'] AS account_id,
    time_value AS txn_time,
    number_value AS amount,
    cell['currency'] AS currency,
    cell['transaction_type'] AS transaction_type,
    cell['counterparty_country'] AS counterparty_country,
    cell['memo'] AS memo
FROM $csv_records
WHERE source_table = 'ledger_csv' AND reason IS NULL
