SELECT account_origin_id, count(*) AS transaction_count, count(amount) AS amount_count,
       avg(amount) AS mean_amount, coalesce(stddev_samp(amount), 0) AS std_amount,
       if(amount_count >= 5, mean_amount + 3 * std_amount, NULL) AS outlier_limit,
       count(*) FILTER (rule_r1_amount_outlier) AS outlier_count
FROM score_transactions
WHERE account_origin_id IS NOT NULL
GROUP BY account_origin_id
