SELECT branch_name, count(*) AS nb_transactions, sum(amount)::DECIMAL(28, 2) AS montant_total,
       ((sum(amount) * 1000)::HUGEINT // count(amount) * 0.001)::DECIMAL(18, 2) AS montant_moyen
FROM clean_transactions
JOIN clean_branches USING (branch_id)
GROUP BY branch_name
