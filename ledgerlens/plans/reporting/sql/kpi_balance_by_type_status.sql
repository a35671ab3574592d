SELECT type_compte, statut_compte, count(*) AS nb_comptes,
       sum(balance)::DECIMAL(28, 2) AS balance_totale,
       ((sum(balance) * 1000)::HUGEINT // count(balance) * 0.001)::DECIMAL(18, 2) AS balance_moyenne
FROM vw_dim_account
GROUP BY ALL
