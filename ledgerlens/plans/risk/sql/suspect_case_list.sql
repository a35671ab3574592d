SELECT transaction_id, branch_id,
       row_number() OVER (PARTITION BY branch_id
                          ORDER BY fraud_risk_score DESC, amount DESC NULLS LAST, transaction_id)
           AS branch_rank,
       account_origin_id, c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       transaction_date, amount, fraud_risk_score, fired_rules
FROM explained_scores
LEFT JOIN clean_accounts a ON a.account_id = account_origin_id
LEFT JOIN clean_customers c ON c.customer_id = a.customer_id
WHERE is_suspected_fraud = 1
