SELECT grouping(annee_mois) = 0 AS by_month, grouping(agence) = 0 AS by_branch,
       grouping(type_transaction) = 0 AS by_type, annee_mois, agence, type_transaction,
       count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       avg(amount) AS average_amount, count(*) FILTER (is_suspected_fraud = 1) AS suspect_count,
       suspect_count / transaction_count AS fraud_rate,
       (sum(amount) FILTER (is_suspected_fraud = 1))::DECIMAL(28, 2) AS suspect_amount,
       avg(fraud_risk_score) AS average_risk_score
FROM vw_fact_transactions
GROUP BY CUBE (annee_mois, agence, type_transaction)
HAVING count(*) > 0
