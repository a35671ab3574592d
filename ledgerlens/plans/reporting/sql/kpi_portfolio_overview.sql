SELECT count(DISTINCT customer_id) AS nb_clients, count(*) AS nb_comptes,
       sum(balance)::DECIMAL(28, 2) AS balance_totale,
       ((sum(balance) * 1000)::HUGEINT // count(balance) * 0.001)::DECIMAL(18, 2)
           AS balance_moyenne_compte
FROM clean_accounts
JOIN clean_customers USING (customer_id)
