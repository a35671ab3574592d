SELECT fired_rules, fraud_risk_score, is_suspected_fraud, count(*) AS transaction_count,
       sum(amount)::DECIMAL(28, 2) AS total_amount,
       count(DISTINCT account_origin_id) AS account_count
FROM explained_scores
GROUP BY ALL
