WITH customers AS (SELECT count(*) AS n FROM clean_customers)
SELECT type_compte, statut_compte, (SELECT n FROM customers) AS customer_count,
       count(*) AS account_count, sum(balance)::DECIMAL(28, 2) AS total_balance,
       sum(balance)::DOUBLE / (SELECT nullif(n, 0) FROM customers) AS balance_per_customer,
       sum(count(*) FILTER (lower(statut_compte) = 'active')) OVER (PARTITION BY type_compte)
           / count(*) AS active_account_share
FROM vw_dim_account
GROUP BY type_compte, statut_compte
