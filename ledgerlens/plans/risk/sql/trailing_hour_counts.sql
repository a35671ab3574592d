-- All rows of the last hour, less those at the same instant with a higher id.
SELECT transaction_id, account_origin_id, transaction_date,
       CASE WHEN account_origin_id IS NOT NULL AND transaction_date IS NOT NULL
            THEN count(*) OVER (PARTITION BY account_origin_id ORDER BY transaction_date
                                RANGE INTERVAL 60 MINUTE PRECEDING)
                 + 1 - row_number() OVER (PARTITION BY account_origin_id, transaction_date
                                          ORDER BY transaction_id DESC)
       END AS trailing_count
FROM clean_transactions
