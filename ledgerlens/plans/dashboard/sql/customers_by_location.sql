SELECT pays, ville, count(*) AS customer_count, sum(balance_totale)::DECIMAL(28, 2) AS total_balance
FROM vw_dim_customer_360
GROUP BY ALL
