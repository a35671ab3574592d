WITH places AS (
    SELECT DISTINCT ON (address_id) * FROM clean_addresses ORDER BY country, city
)
SELECT customer_id, first_name || ' ' || last_name AS nom_complet, date_of_birth,
       type_name AS type_client, city AS ville, country AS pays,
       (SELECT count(*) FROM clean_accounts a WHERE a.customer_id = c.customer_id) AS nb_comptes,
       (SELECT coalesce(sum(balance), 0)::DECIMAL(28, 2) FROM clean_accounts a
        WHERE a.customer_id = c.customer_id) AS balance_totale
FROM clean_customers c
LEFT JOIN customer_types USING (customer_type_id)
LEFT JOIN places USING (address_id)
