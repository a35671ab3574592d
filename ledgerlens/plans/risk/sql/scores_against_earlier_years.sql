-- All transactions, with the two amount rules judged on the rows dated before 2024 alone.
WITH earlier AS (
    SELECT * FROM transaction_evidence WHERE transaction_date < TIMESTAMP '2024-01-01'
), baselines AS (
    SELECT account_origin_id, count(cents) AS n, sum(cents) AS total,
           count(cents) * sum(cents * cents) - sum(cents) * sum(cents) AS spread
    FROM earlier GROUP BY account_origin_id
), earlier_amounts AS (
    SELECT list(cents ORDER BY cents) AS sorted, (count(*) - 1) * 90 AS hundredths
    FROM earlier WHERE cents IS NOT NULL
), high_amount AS (
    SELECT sorted[hundredths // 100 + 1] * (100 - hundredths % 100)
           + sorted[(hundredths + 99) // 100 + 1] * (hundredths % 100) AS hundredths_of_cents
    FROM earlier_amounts
), judged AS (
    SELECT s.*, b.n * e.cents - b.total AS gap,
           coalesce(b.n >= 5 AND gap > 0 AND gap * gap * (b.n - 1) > 9 * b.n * b.spread, false)
               AS is_outlier,
           coalesce(s.is_night AND 100 * e.cents > (FROM high_amount), false) AS is_high_at_night
    FROM score_transactions s
    JOIN transaction_evidence e USING (transaction_id)
    LEFT JOIN baselines b ON b.account_origin_id = s.account_origin_id
)
SELECT transaction_id, account_origin_id, transaction_date, amount,
       least(100, 25 * is_outlier::INT + 15 * is_high_at_night::INT
                + 15 * rule_r3_self_transfer::INT + 20 * rule_r4_burst::INT
                + 20 * rule_r5_drains_balance::INT + 25 * rule_r6_inactive_account::INT)
           AS fraud_risk_score,
       concat_ws('+', if(is_outlier, 'R1', NULL), if(is_high_at_night, 'R2', NULL),
                 if(rule_r3_self_transfer, 'R3', NULL), if(rule_r4_burst, 'R4', NULL),
                 if(rule_r5_drains_balance, 'R5', NULL), if(rule_r6_inactive_account, 'R6', NULL))
           AS fired_rules
FROM judged
