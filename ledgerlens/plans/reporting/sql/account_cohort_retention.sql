WITH activity AS (
    SELECT DISTINCT account_origin_id AS account_id, date_trunc('month', transaction_date) AS seen
    FROM clean_transactions
    WHERE transaction_date < TIMESTAMP '2024-07-01'
), observed AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 MONTH)) AS seen FROM activity
)
SELECT strftime(a.opening_date, '%Y-%m') AS mois_ouverture, strftime(o.seen, '%Y-%m') AS annee_mois,
       date_diff('month', a.opening_date, o.seen)::INTEGER AS months_open, count(*) AS cohort_size,
       count(t.account_id) AS active_count, count(t.account_id) / count(*) AS active_share
FROM clean_accounts a
JOIN observed o ON o.seen >= date_trunc('month', a.opening_date)
LEFT JOIN activity t ON t.account_id = a.account_id AND t.seen = o.seen
GROUP BY ALL
