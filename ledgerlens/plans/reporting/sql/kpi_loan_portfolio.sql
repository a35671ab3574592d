SELECT status_name AS statut_pret, count(*) AS nb_prets,
       sum(principal_amount)::DECIMAL(28, 2) AS encours_total,
       ((sum(interest_rate) * 1000000)::HUGEINT // count(interest_rate) * 0.0001)::DECIMAL(9, 2)
           AS taux_interet_moyen_pct,
       (count(*) * 100000 // (SELECT count(*) FROM clean_loans) * 0.001)::DECIMAL(9, 2)
           AS pct_du_portefeuille
FROM clean_loans
JOIN loan_statuses USING (loan_status_id)
GROUP BY status_name
