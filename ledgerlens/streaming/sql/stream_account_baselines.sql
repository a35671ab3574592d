SELECT account_origin_id, count(amount) AS amount_count, avg(amount) AS mean_amount,
       coalesce(stddev_samp(amount), 0) AS std_amount, max(transaction_date) AS last_transaction
FROM clean_transactions
WHERE account_origin_id IS NOT NULL
GROUP BY account_origin_id
