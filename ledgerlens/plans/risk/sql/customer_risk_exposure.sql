WITH holdings AS (
    SELECT customer_id, count(*) AS accounts, sum(balance) AS balance
    FROM clean_accounts GROUP BY customer_id
), borrowing AS (
    SELECT customer_id, sum(principal_amount) AS principal,
           sum(principal_amount) FILTER (regexp_matches(status_name, 'overdue|default', 'i')) AS bad
    FROM clean_loans
    JOIN clean_accounts USING (account_id)
    LEFT JOIN loan_statuses USING (loan_status_id)
    GROUP BY customer_id
), activity AS (
    SELECT customer_id, count(*) AS payments, count(*) FILTER (is_suspected_fraud = 1) AS suspects,
           sum(amount) FILTER (is_suspected_fraud = 1) AS suspect_money,
           max(fraud_risk_score) AS max_risk_score
    FROM score_transactions
    JOIN clean_accounts ON account_id = account_origin_id
    GROUP BY customer_id
)
SELECT customer_id, coalesce(accounts, 0) AS account_count,
       coalesce(balance, 0)::DECIMAL(28, 2) AS total_balance,
       coalesce(principal, 0)::DECIMAL(28, 2) AS loan_principal,
       coalesce(bad, 0)::DECIMAL(28, 2) AS non_performing_principal,
       coalesce(payments, 0) AS transaction_count, coalesce(suspects, 0) AS suspect_count,
       coalesce(suspect_money, 0)::DECIMAL(28, 2) AS suspect_amount, max_risk_score
FROM clean_customers
LEFT JOIN holdings USING (customer_id)
LEFT JOIN borrowing USING (customer_id)
LEFT JOIN activity USING (customer_id)
