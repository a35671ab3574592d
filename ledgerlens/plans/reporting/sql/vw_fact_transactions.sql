SELECT transaction_id, transaction_date, strftime(transaction_date, '%Y-%m') AS annee_mois, amount,
       type_name AS type_transaction, branch_name AS agence, account_origin_id,
       account_destination_id, is_weekend, is_night, is_self_transfer, fraud_risk_score,
       is_suspected_fraud
FROM score_transactions
JOIN transaction_types USING (transaction_type_id)
JOIN clean_branches USING (branch_id)
