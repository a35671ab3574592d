WITH RECURSIVE reached AS (
    SELECT transaction_id, account_destination_id, transaction_date, 0 AS hops,
           transaction_id AS source_transaction_id
    FROM movements WHERE is_suspected_fraud = 1
    UNION ALL
    SELECT b.transaction_id, b.account_destination_id, b.transaction_date, a.hops + 1,
           min(a.source_transaction_id)
    FROM reached a
    JOIN movements b
      ON b.account_origin_id = a.account_destination_id
     AND b.transaction_date > a.transaction_date
     AND b.transaction_date <= a.transaction_date + INTERVAL 24 HOUR
    WHERE a.hops < 5
    GROUP BY ALL
)
SELECT transaction_id, m.account_origin_id, m.account_destination_id, m.amount, hops,
       source_transaction_id
FROM reached
JOIN movements m USING (transaction_id)
QUALIFY hops = min(hops) OVER (PARTITION BY transaction_id)
