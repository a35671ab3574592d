SELECT strftime(opening_date, '%Y-%m') AS mois_ouverture, count(*) AS nb_nouveaux_comptes
FROM clean_accounts
WHERE opening_date IS NOT NULL
GROUP BY ALL
