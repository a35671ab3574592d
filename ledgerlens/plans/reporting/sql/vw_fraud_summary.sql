SELECT branch_name AS agence, count(*) AS nb_transactions,
       count(*) FILTER (is_suspected_fraud = 1) AS nb_suspectes,
       (sum(fraud_risk_score) * 1000 // count(*) * 0.001)::DECIMAL(9, 2) AS score_risque_moyen,
       coalesce(sum(amount) FILTER (is_suspected_fraud = 1), 0)::DECIMAL(28, 2)
           AS montant_suspect_total
FROM score_transactions
JOIN clean_branches USING (branch_id)
GROUP BY branch_name
