-- The default statement: suspect money per quarter and country.
SELECT year(transaction_date)::INT AS year, quarter(transaction_date)::INT AS quarter, pays,
       count(*) AS suspect_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount)::DECIMAL(28, 2) AS suspect_amount
FROM vw_fact_transactions
JOIN clean_accounts ON account_id = account_origin_id
JOIN vw_dim_customer_360 USING (customer_id)
WHERE is_suspected_fraud = 1 AND transaction_date IS NOT NULL
GROUP BY ALL
