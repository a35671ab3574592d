WITH hits AS (
    SELECT *, coalesce(transaction_date > lag(transaction_date) OVER timeline + INTERVAL 60 MINUTE,
                       true) AS starts_episode
    FROM score_transactions WHERE rule_r4_burst
    WINDOW timeline AS (PARTITION BY account_origin_id ORDER BY transaction_date, transaction_id)
), numbered AS (
    SELECT *, sum(starts_episode::INT) OVER (
                  PARTITION BY account_origin_id ORDER BY transaction_date, transaction_id
              ) AS episode
    FROM hits
)
SELECT account_origin_id, min(transaction_date) AS first_hit, max(transaction_date) AS last_hit,
       count(*) AS hit_count, sum(amount)::DECIMAL(28, 2) AS hit_amount,
       count(DISTINCT account_destination_id) AS destination_count
FROM numbered
GROUP BY account_origin_id, episode
