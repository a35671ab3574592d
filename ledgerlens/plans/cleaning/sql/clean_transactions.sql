SELECT t.* EXCLUDE (source_seq),
       coalesce(transaction_date > TIMESTAMP '2024-07-01', false) AS is_future_date,
       coalesce(account_origin_id = account_destination_id, false) AS is_self_transfer,
       NOT EXISTS (FROM raw_accounts WHERE account_id = t.account_origin_id) AS origin_orphan,
       NOT EXISTS (FROM raw_accounts WHERE account_id = t.account_destination_id)
           AS destination_orphan,
       year(transaction_date)::INT AS transaction_year,
       month(transaction_date)::INT AS transaction_month,
       hour(transaction_date)::INT AS transaction_hour,
       (isodow(transaction_date) - 1)::INT AS transaction_dow,
       coalesce(transaction_dow IN (5, 6), false) AS is_weekend,
       coalesce(transaction_hour NOT BETWEEN 6 AND 21, false) AS is_night
FROM first_transaction_copies t
