SELECT transaction_id, e.amount, s.fraud_risk_score AS old_score,
       least(100,
           if(n >= 10 AND excess > 0 AND 4 * excess * excess * (n - 1) > 25 * n * spread, 30, 0)
           + if(e.is_night AND 100 * smaller_amounts > 95 * last_place, 20, 0)
           + if(e.is_self_transfer, 10, 0)
           + if(third_before >= e.transaction_date - INTERVAL 30 MINUTE, 25, 0)
           + if(e.origin_balance > 0 AND e.amount >= 0.8 * e.origin_balance::DECIMAL(30, 2), 20, 0)
           + if(origin_is_inactive, 25, 0)) AS new_score,
       s.is_suspected_fraud AS old_verdict, (new_score >= 55)::INT AS new_verdict
FROM transaction_evidence e
JOIN score_transactions s USING (transaction_id)
WHERE old_verdict <> new_verdict
