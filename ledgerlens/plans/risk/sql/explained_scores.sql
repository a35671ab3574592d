-- Scored transactions with the list of the rules that they fired.
SELECT *, coalesce(nullif(concat_ws('+',
           if(rule_r1_amount_outlier, 'R1', NULL), if(rule_r2_night_high_amount, 'R2', NULL),
           if(rule_r3_self_transfer, 'R3', NULL), if(rule_r4_burst, 'R4', NULL),
           if(rule_r5_drains_balance, 'R5', NULL), if(rule_r6_inactive_account, 'R6', NULL)
       ), ''), 'none') AS fired_rules
FROM score_transactions
