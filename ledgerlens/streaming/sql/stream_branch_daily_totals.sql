SELECT branch_id, transaction_date::DATE AS date_key, count(*) AS transaction_count,
       count(*) FILTER (is_night) AS night_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM clean_transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
