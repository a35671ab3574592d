WITH grid AS (
    SELECT unnest((SELECT list(DISTINCT annee_mois) FROM dim_date)) AS annee_mois, type_transaction
    FROM (SELECT DISTINCT type_transaction FROM vw_fact_transactions)
)
SELECT annee_mois, type_transaction, sum(amount)::DECIMAL(28, 2) AS total_amount,
       lag(total_amount) OVER (PARTITION BY type_transaction ORDER BY annee_mois)
           AS previous_month_amount,
       (coalesce(total_amount, 0) - previous_month_amount)::DOUBLE
           / nullif(previous_month_amount, 0) AS amount_mom_growth
FROM grid
LEFT JOIN vw_fact_transactions USING (annee_mois, type_transaction)
GROUP BY annee_mois, type_transaction
