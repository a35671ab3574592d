WITH RECURSIVE trimming AS (
    SELECT transaction_id, account_origin_id, amount,
           (amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
           0 AS found_in_round, NULL::DOUBLE AS outlier_limit, false AS is_removed
    FROM clean_transactions
    WHERE account_origin_id IS NOT NULL AND amount IS NOT NULL
    UNION ALL
    SELECT transaction_id, account_origin_id, amount, cents, found_in_round + 1, next_limit,
           n >= 5 AND excess > 0 AND excess * excess * (n - 1) > 9 * n * spread AS is_outlier
    FROM (
        SELECT *, count(*) OVER account AS n, sum(cents) OVER account AS total,
               n * cents - total AS excess,
               n * sum(cents * cents) OVER account - total * total AS spread,
               avg(amount) OVER account + 3 * stddev_samp(amount) OVER account AS next_limit
        FROM trimming WHERE NOT is_removed
        WINDOW account AS (PARTITION BY account_origin_id)
    )
    QUALIFY bool_or(is_outlier) OVER (PARTITION BY account_origin_id)
)
SELECT transaction_id, account_origin_id, amount, found_in_round, outlier_limit
FROM trimming WHERE is_removed
