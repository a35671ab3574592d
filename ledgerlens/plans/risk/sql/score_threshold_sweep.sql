SELECT threshold::INT AS threshold, count(transaction_id) AS alert_count,
       alert_count / (SELECT nullif(count(*), 0) FROM score_transactions) AS alert_rate,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS alert_amount,
       count(DISTINCT account_origin_id) AS account_count
FROM generate_series(0, 100, 5) AS levels(threshold)
LEFT JOIN score_transactions ON fraud_risk_score >= threshold
GROUP BY levels.threshold
