SELECT transaction_id, account_origin_id, account_destination_id, transaction_type_id, amount,
       transaction_date, branch_id, description, is_future_date, is_self_transfer, is_weekend,
       is_night, fraud_risk_score, is_suspected_fraud
FROM score_transactions
