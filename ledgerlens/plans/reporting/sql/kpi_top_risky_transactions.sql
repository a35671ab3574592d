SELECT transaction_id, account_origin_id, account_destination_id, amount, transaction_date,
       fraud_risk_score
FROM score_transactions
ORDER BY fraud_risk_score DESC, amount DESC NULLS LAST, transaction_id
LIMIT 10
