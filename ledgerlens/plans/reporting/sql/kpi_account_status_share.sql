SELECT status_name AS statut_compte, count(*) AS nb_comptes,
       (count(*) * 100000 // (SELECT count(*) FROM clean_accounts) * 0.001)::DECIMAL(9, 2)
           AS pct_du_total
FROM clean_accounts
JOIN account_statuses USING (account_status_id)
GROUP BY status_name
