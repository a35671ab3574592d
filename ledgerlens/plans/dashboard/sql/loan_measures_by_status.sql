SELECT type_compte, statut_pret, sum(principal_amount)::DECIMAL(28, 2) AS loan_principal,
       (sum(sum(principal_amount) FILTER (lower(statut_pret) = 'overdue'))
           OVER (PARTITION BY type_compte))::DECIMAL(28, 2) AS overdue_principal,
       overdue_principal::DOUBLE / nullif(loan_principal, 0) AS npl_ratio,
       avg(interest_rate) AS average_interest_rate
FROM vw_fact_loans
LEFT JOIN vw_dim_account USING (account_id)
GROUP BY type_compte, statut_pret
