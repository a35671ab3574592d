WITH RECURSIVE ends AS (
    SELECT account_origin_id AS account_id, is_suspected_fraud AS suspect FROM score_transactions
    UNION ALL SELECT account_destination_id, 0 FROM score_transactions
), base AS (
    SELECT account_id,
           coalesce(sum(suspect) / nullif(sum(sum(suspect)) OVER (), 0), 1 / count(*) OVER ())
               AS base_risk
    FROM ends WHERE account_id IS NOT NULL GROUP BY account_id
), flows AS (
    SELECT account_origin_id AS sender, account_destination_id AS receiver,
           sum(amount)::DOUBLE / sum(sum(amount)) OVER (PARTITION BY account_origin_id) AS share
    FROM score_transactions
    WHERE amount > 0 AND account_origin_id <> account_destination_id
    GROUP BY account_origin_id, account_destination_id
), spreading AS (
    SELECT account_id, base_risk, base_risk AS risk, 0 AS step FROM base
    UNION ALL
    SELECT account_id, base_risk,
           0.15 * base_risk + 0.85 * (coalesce(received, 0) + base_risk * sum(
               if(account_id IN (SELECT sender FROM flows), 0, risk)) OVER ()),
           step + 1
    FROM spreading
    LEFT JOIN (
        SELECT receiver, sum(risk * share) AS received
        FROM spreading JOIN flows ON sender = account_id
        GROUP BY receiver
    ) ON receiver = account_id
    WHERE step < 20
)
SELECT account_id, base_risk, risk FROM spreading WHERE step = 20
