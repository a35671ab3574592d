SELECT transaction_id, amount, fraud_risk_score, is_suspected_fraud,
       count(*) OVER (PARTITION BY fraud_risk_score) AS stratum_size,
       stratum_size / least(stratum_size, 50) AS sample_weight
FROM score_transactions
QUALIFY row_number() OVER (PARTITION BY fraud_risk_score
                           ORDER BY sha256(transaction_id::TEXT)) <= 50
