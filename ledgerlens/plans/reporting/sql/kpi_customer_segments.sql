SELECT type_name AS type_client, count(DISTINCT customer_id) AS nb_clients,
       sum(balance)::DECIMAL(28, 2) AS balance_totale,
       ((sum(balance) * 1000)::HUGEINT // count(balance) * 0.001)::DECIMAL(18, 2) AS balance_moyenne
FROM clean_accounts
JOIN clean_customers USING (customer_id)
JOIN customer_types USING (customer_type_id)
GROUP BY type_name
