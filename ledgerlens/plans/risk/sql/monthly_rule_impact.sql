WITH per_rule AS (
    SELECT strftime(transaction_date, '%Y-%m') AS annee_mois, fraud_risk_score, fired_rules,
           unnest(['R1_amount_outlier', 'R2_night_high_amount', 'R3_self_transfer', 'R4_burst',
                   'R5_drains_balance', 'R6_inactive_account']) AS regle,
           unnest([25, 15, 15, 20, 20, 25]) AS points
    FROM explained_scores
    WHERE transaction_date IS NOT NULL
), judged AS (
    SELECT *, contains(fired_rules, left(regle, 2)) AS fired FROM per_rule
)
SELECT annee_mois, regle, count(*) FILTER (fired) AS hit_count, hit_count / count(*) AS hit_rate,
       count(*) FILTER (fired AND fraud_risk_score >= 50) AS suspect_count,
       count(*) FILTER (fired AND fraud_risk_score BETWEEN 50 AND 49 + points) AS decisive_count
FROM judged
GROUP BY annee_mois, regle
