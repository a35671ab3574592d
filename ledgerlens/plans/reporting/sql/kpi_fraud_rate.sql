SELECT count(*) AS total_transactions, count(*) FILTER (is_suspected_fraud = 1) AS nb_suspectes,
       (nb_suspectes * 1000000 // nullif(total_transactions, 0) * 0.0001)::DECIMAL(9, 3)
           AS taux_fraude_pct,
       coalesce(sum(amount) FILTER (is_suspected_fraud = 1), 0)::DECIMAL(28, 2)
           AS montant_suspect_total
FROM score_transactions
