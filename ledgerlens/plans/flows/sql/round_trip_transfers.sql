SELECT sent.transaction_id, sent.account_origin_id, sent.account_destination_id, sent.amount,
       back.transaction_id AS return_id, back.amount AS return_amount,
       (epoch_us(back.transaction_date) - epoch_us(sent.transaction_date)) / 6e7
           AS minutes_to_return
FROM movements sent
JOIN movements back
  ON back.account_origin_id = sent.account_destination_id
 AND back.account_destination_id = sent.account_origin_id
 AND back.transaction_date > sent.transaction_date
 AND back.transaction_date <= sent.transaction_date + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY sent.transaction_id
                           ORDER BY back.transaction_date, back.transaction_id) = 1
