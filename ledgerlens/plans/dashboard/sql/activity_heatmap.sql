SELECT (isodow(transaction_date) - 1)::INT AS day_of_week,
       hour(transaction_date)::INT AS hour_of_day, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM vw_fact_transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
