WITH sides AS (
    SELECT account_origin_id AS account_id, account_destination_id AS other, false AS enters, *
    FROM clean_transactions
    UNION ALL SELECT account_destination_id, account_origin_id, true, * FROM clean_transactions
)
SELECT account_id, strftime(transaction_date, '%Y-%m') AS annee_mois,
       count(*) FILTER (enters) AS in_count,
       coalesce(sum(amount) FILTER (enters), 0)::DECIMAL(28, 2) AS in_amount,
       count(*) FILTER (NOT enters) AS out_count,
       coalesce(sum(amount) FILTER (NOT enters), 0)::DECIMAL(28, 2) AS out_amount,
       (in_amount - out_amount)::DECIMAL(28, 2) AS net_amount,
       (sum(net_amount) OVER (PARTITION BY account_id ORDER BY annee_mois))::DECIMAL(28, 2)
           AS running_net,
       count(DISTINCT other) FILTER (other <> account_id) AS counterparty_count
FROM sides
WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, annee_mois
