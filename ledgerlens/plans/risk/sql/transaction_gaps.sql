SELECT transaction_id, account_origin_id, transaction_date,
       CASE WHEN account_origin_id IS NOT NULL AND transaction_date IS NOT NULL
            THEN lag(transaction_date) OVER (
                PARTITION BY account_origin_id ORDER BY transaction_date, transaction_id)
       END AS prev_time,
       (epoch_us(transaction_date) - epoch_us(prev_time)) / 6e7 AS gap_minutes
FROM clean_transactions
