SELECT customer_id, first_name || ' ' || last_name AS client, count(*) AS nb_comptes,
       sum(balance)::DECIMAL(28, 2) AS balance_totale
FROM clean_accounts
JOIN clean_customers USING (customer_id)
GROUP BY ALL
ORDER BY balance_totale DESC NULLS LAST, customer_id
LIMIT 10
