SELECT strftime(transaction_date, '%Y-%m') AS mois, count(*) AS nb_transactions,
       sum(amount)::DECIMAL(28, 2) AS montant_total,
       ((sum(amount) * 1000)::HUGEINT // count(amount) * 0.001)::DECIMAL(18, 2) AS montant_moyen
FROM clean_transactions
WHERE transaction_date IS NOT NULL
GROUP BY mois
