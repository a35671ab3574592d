WITH days AS (
    SELECT unnest(generate_series(min(transaction_date)::DATE, max(transaction_date)::DATE,
                                  INTERVAL 1 DAY))::DATE AS date_key
    FROM clean_transactions
)
SELECT date_key, year(date_key)::INT AS year, month(date_key)::INT AS month,
       monthname(date_key) AS month_name, day(date_key)::INT AS day,
       (isodow(date_key) - 1)::INT AS day_of_week, dayname(date_key) AS day_name,
       quarter(date_key)::INT AS quarter, isodow(date_key) > 5 AS is_weekend,
       strftime(date_key, '%Y-%m') AS annee_mois
FROM days
