WITH sliced AS (
    SELECT *, year(transaction_date) = 2023 AND agence IN ('Head Office', 'Online Desk')
              AND type_transaction IN ('Wire', 'Card Purchase') AS passes
    FROM model_rows
)
SELECT pays, count(customer_id) AS customer_count, count(account_id) AS account_count,
       sum(balance)::DECIMAL(28, 2) AS total_balance,
       sum(principal_amount)::DECIMAL(28, 2) AS loan_principal,
       (sum(principal_amount) FILTER (lower(statut_pret) = 'overdue'))::DOUBLE
           / nullif(loan_principal, 0) AS npl_ratio,
       count(*) FILTER (passes) AS transaction_count,
       (sum(amount) FILTER (passes))::DECIMAL(28, 2) AS total_amount,
       avg(amount) FILTER (passes) AS average_amount,
       count(*) FILTER (passes AND is_suspected_fraud = 1) AS suspect_count,
       suspect_count / nullif(transaction_count, 0) AS fraud_rate,
       (sum(amount) FILTER (passes AND is_suspected_fraud = 1))::DECIMAL(28, 2) AS suspect_amount,
       avg(fraud_risk_score) FILTER (passes) AS average_risk_score
FROM sliced
GROUP BY pays
