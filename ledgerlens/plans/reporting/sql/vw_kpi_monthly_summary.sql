SELECT strftime(transaction_date, '%Y-%m') AS annee_mois, count(*) AS nb_transactions,
       sum(amount)::DECIMAL(28, 2) AS montant_total,
       ((sum(amount) * 1000)::HUGEINT // count(amount) * 0.001)::DECIMAL(18, 2) AS montant_moyen,
       count(*) FILTER (is_suspected_fraud = 1) AS nb_suspectes,
       (nb_suspectes * 1000000 // nb_transactions * 0.0001)::DECIMAL(9, 3) AS taux_fraude_pct
FROM score_transactions
WHERE transaction_date IS NOT NULL
GROUP BY annee_mois
