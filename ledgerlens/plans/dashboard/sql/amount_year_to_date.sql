WITH grid AS (
    SELECT unnest((SELECT list(date_key) FROM dim_date)) AS date_key, type_transaction
    FROM (SELECT DISTINCT type_transaction FROM vw_fact_transactions)
), dated AS (
    SELECT *, transaction_date::DATE AS date_key FROM vw_fact_transactions
)
SELECT date_key, type_transaction, sum(amount)::DECIMAL(28, 2) AS total_amount,
       (sum(total_amount) OVER (PARTITION BY type_transaction, year(date_key) ORDER BY date_key)
       )::DECIMAL(28, 2) AS amount_ytd
FROM grid
LEFT JOIN dated USING (date_key, type_transaction)
GROUP BY date_key, type_transaction
