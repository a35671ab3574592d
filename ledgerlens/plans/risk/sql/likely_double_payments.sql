SELECT transaction_id, account_origin_id, account_destination_id, amount, transaction_date,
       lag(transaction_id) OVER same_payment AS earlier_id,
       (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER same_payment)) / 6e7
           AS minutes_apart
FROM clean_transactions
WHERE account_origin_id IS NOT NULL AND account_destination_id IS NOT NULL
  AND transaction_date IS NOT NULL AND amount > 0
WINDOW same_payment AS (PARTITION BY account_origin_id, account_destination_id, amount
                        ORDER BY transaction_date, transaction_id)
QUALIFY minutes_apart <= 10
