-- Rows from 2024 on come after all old rows in time, so they cannot change an old row's burst.
SELECT transaction_id, earlier.account_origin_id, earlier.fraud_risk_score AS old_score,
       later.fraud_risk_score AS new_score, (old_score >= 50)::INT AS old_verdict,
       later.is_suspected_fraud AS new_verdict
FROM scores_against_earlier_years earlier
JOIN score_transactions later USING (transaction_id)
WHERE earlier.transaction_date < TIMESTAMP '2024-01-01' AND old_score <> new_score
