WITH RECURSIVE links AS (
    SELECT account_origin_id AS one, account_destination_id AS other, amount
    FROM score_transactions
    WHERE is_suspected_fraud = 1 AND account_origin_id <> account_destination_id
), neighbours AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), labels AS (
    SELECT DISTINCT one AS account_id, one AS label FROM neighbours
    UNION
    SELECT other, label FROM labels JOIN neighbours ON one = account_id WHERE label < other
), members AS (
    SELECT account_id, min(label) AS ring_id FROM labels GROUP BY account_id
), rings AS (
    SELECT ring_id, count(DISTINCT account_id) AS ring_size, count(one) AS ring_transactions,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS ring_amount
    FROM members LEFT JOIN links ON one = account_id
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
