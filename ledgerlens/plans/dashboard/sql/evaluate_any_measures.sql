-- The default choice: all nineteen measures per month and customer type.
WITH payments AS (
    SELECT * FROM model_rows WHERE transaction_id IS NOT NULL
    UNION ALL BY NAME
    SELECT unnest((SELECT list(DISTINCT annee_mois) FROM dim_date)) AS annee_mois, type_client
    FROM (SELECT DISTINCT type_client FROM model_rows WHERE transaction_id IS NOT NULL)
), monthly AS (
    SELECT annee_mois, type_client, count(transaction_id) AS n,
           sum(amount)::DECIMAL(28, 2) AS total, avg(amount) AS mean,
           count(*) FILTER (is_suspected_fraud = 1) AS suspects,
           (sum(amount) FILTER (is_suspected_fraud = 1))::DECIMAL(28, 2) AS suspect_total,
           avg(fraud_risk_score) AS mean_score,
           lag(total) OVER (PARTITION BY type_client, annee_mois IS NULL ORDER BY annee_mois)
               AS previous,
           lag(n) OVER (PARTITION BY type_client, annee_mois IS NULL ORDER BY annee_mois)
               AS previous_count,
           sum(total) OVER (PARTITION BY type_client, left(annee_mois, 4) ORDER BY annee_mois)
               AS so_far
    FROM payments
    GROUP BY annee_mois, type_client
)
SELECT annee_mois, m.type_client, customer_count, account_count, total_balance,
       balance_per_customer, active_account_share, n AS transaction_count, total AS total_amount,
       mean AS average_amount, suspects AS suspect_count, suspects / nullif(n, 0) AS fraud_rate,
       suspect_total AS suspect_amount, mean_score AS average_risk_score, loan_principal,
       overdue_principal, npl_ratio, average_interest_rate, previous AS previous_month_amount,
       (coalesce(total, 0) - previous)::DOUBLE / nullif(previous, 0) AS amount_mom_growth,
       if(annee_mois IS NULL, NULL, so_far)::DECIMAL(28, 2) AS amount_ytd
FROM monthly m
JOIN measures_by_customer_type c ON c.type_client IS NOT DISTINCT FROM m.type_client
WHERE n > 0 OR previous_count > 0
