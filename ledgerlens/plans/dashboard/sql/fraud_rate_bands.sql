SELECT agence, count(*) AS transaction_count,
       count(*) FILTER (is_suspected_fraud = 1) AS suspect_count,
       suspect_count / transaction_count AS fraud_rate,
       CASE WHEN 200 * suspect_count < transaction_count THEN 'green'
            WHEN 50 * suspect_count > transaction_count THEN 'red'
            ELSE 'orange' END AS band
FROM vw_fact_transactions
GROUP BY agence
