-- The sixteen headline measures, per customer type and for the whole bank.
SELECT grouping(type_client) = 1 AS is_total, type_client,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT account_id) AS account_count,
       sum(balance)::DECIMAL(28, 2) AS total_balance,
       total_balance::DOUBLE / nullif(customer_count, 0) AS balance_per_customer,
       count(*) FILTER (lower(statut_compte) = 'active') / nullif(account_count, 0)
           AS active_account_share,
       count(transaction_id) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount,
       avg(amount) AS average_amount,
       count(*) FILTER (is_suspected_fraud = 1) AS suspect_count,
       suspect_count / nullif(transaction_count, 0) AS fraud_rate,
       (sum(amount) FILTER (is_suspected_fraud = 1))::DECIMAL(28, 2) AS suspect_amount,
       avg(fraud_risk_score) AS average_risk_score,
       sum(principal_amount)::DECIMAL(28, 2) AS loan_principal,
       (sum(principal_amount) FILTER (lower(statut_pret) = 'overdue'))::DECIMAL(28, 2)
           AS overdue_principal,
       overdue_principal::DOUBLE / nullif(loan_principal, 0) AS npl_ratio,
       avg(interest_rate) AS average_interest_rate
FROM model_rows
GROUP BY ROLLUP (type_client)
