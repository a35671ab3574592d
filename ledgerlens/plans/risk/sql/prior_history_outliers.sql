WITH payments AS (
    SELECT *, (amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM clean_transactions
    WHERE account_origin_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
), judged AS (
    SELECT *, count(*) OVER history AS n, sum(cents) OVER history AS total,
           n * cents - total AS excess,
           n * sum(cents * cents) OVER history - total * total AS spread,
           avg(amount) OVER history AS history_mean,
           stddev_samp(amount) OVER history AS history_std
    FROM payments
    WINDOW history AS (PARTITION BY account_origin_id ORDER BY transaction_date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT transaction_id, account_origin_id, amount, n AS history_count, history_mean, history_std
FROM judged
WHERE n >= 5 AND excess > 0 AND excess * excess * (n - 1) > 9 * n * spread
