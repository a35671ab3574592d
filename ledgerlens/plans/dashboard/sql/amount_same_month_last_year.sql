WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT annee_mois) FROM dim_date)) AS annee_mois, agence
    FROM (SELECT DISTINCT agence FROM vw_fact_transactions)
)
SELECT g.annee_mois, g.agence, sum(amount)::DECIMAL(28, 2) AS total_amount,
       lag(total_amount, 12) OVER (PARTITION BY g.agence ORDER BY g.annee_mois) AS last_year_amount
FROM grid g
LEFT JOIN vw_fact_transactions t
  ON t.annee_mois = g.annee_mois AND t.agence IS NOT DISTINCT FROM g.agence
GROUP BY g.annee_mois, g.agence
