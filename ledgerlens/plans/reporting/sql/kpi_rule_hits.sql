SELECT regle, count(transaction_id) AS occurrences
FROM unnest(['R1_amount_outlier', 'R2_night_high_amount', 'R3_self_transfer', 'R4_burst',
             'R5_drains_balance', 'R6_inactive_account']) AS labels(regle)
LEFT JOIN explained_scores ON contains(fired_rules, left(regle, 2))
GROUP BY regle
