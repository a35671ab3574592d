SELECT t.*,
       coalesce(n >= 5 AND excess > 0 AND excess * excess * (n - 1) > 9 * n * spread, false)
           AS rule_r1_amount_outlier,
       coalesce(t.is_night AND 100 * smaller_amounts > 90 * last_place, false)
           AS rule_r2_night_high_amount,
       t.is_self_transfer AS rule_r3_self_transfer,
       coalesce(fifth_before >= t.transaction_date - INTERVAL 60 MINUTE, false) AS rule_r4_burst,
       origin_balance,
       coalesce(origin_balance > 0 AND t.amount >= 0.9 * origin_balance::DECIMAL(30, 2), false)
           AS rule_r5_drains_balance,
       origin_status_id,
       origin_is_inactive AS rule_r6_inactive_account,
       least(100, 25 * rule_r1_amount_outlier::INT + 15 * rule_r2_night_high_amount::INT
                + 15 * rule_r3_self_transfer::INT + 20 * rule_r4_burst::INT
                + 20 * rule_r5_drains_balance::INT + 25 * rule_r6_inactive_account::INT)
           AS fraud_risk_score,
       (fraud_risk_score >= 50)::INT AS is_suspected_fraud
FROM clean_transactions t
JOIN transaction_evidence USING (transaction_id)
