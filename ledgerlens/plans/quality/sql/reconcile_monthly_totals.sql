WITH model AS (
    SELECT annee_mois, count(*) AS n, count(DISTINCT transaction_id) AS ids, sum(amount) AS money,
           count(*) FILTER (is_suspected_fraud = 1) AS suspects
    FROM vw_fact_transactions GROUP BY annee_mois
)
SELECT annee_mois, nb_transactions AS summary_count, montant_total AS summary_amount,
       nb_suspectes AS summary_suspects, coalesce(n, 0) AS model_count,
       money::DECIMAL(28, 2) AS model_amount, coalesce(suspects, 0) AS model_suspects,
       nb_transactions - coalesce(ids, 0) AS dropped_count, coalesce(n - ids, 0) AS extra_count,
       dropped_count = 0 AND extra_count = 0 AS is_reconciled
FROM vw_kpi_monthly_summary
LEFT JOIN model USING (annee_mois)
