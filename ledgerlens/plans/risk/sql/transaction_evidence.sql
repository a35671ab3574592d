-- What the rules need to know about each transaction. The amount is more than k deviations above
-- its account's mean when excess > 0 and excess^2 * (n - 1) > k^2 * n * spread, all in cents.
WITH payments AS (
    SELECT *, (amount::DECIMAL(30, 2) * 100)::HUGEINT AS cents FROM clean_transactions
)
SELECT t.*, a.balance AS origin_balance, a.account_status_id AS origin_status_id,
       coalesce(s.status_name ILIKE '%inactive%' OR s.status_name ILIKE '%closed%', false)
           AS origin_is_inactive,
       if(account_origin_id IS NULL, 0, count(cents) OVER account) AS n,
       n * cents - sum(cents) OVER account AS excess,
       n * sum(cents * cents) OVER account - sum(cents) OVER account * sum(cents) OVER account
           AS spread,
       if(account_origin_id IS NULL, NULL, lag(transaction_date, 3) OVER timeline) AS third_before,
       if(account_origin_id IS NULL, NULL, lag(transaction_date, 5) OVER timeline) AS fifth_before,
       -- The amount exceeds the p-th percentile when 100 * smaller_amounts > p * last_place.
       if(amount IS NULL, NULL, rank() OVER (ORDER BY amount NULLS LAST) - 1) AS smaller_amounts,
       count(amount) OVER () - 1 AS last_place
FROM payments t
LEFT JOIN clean_accounts a ON a.account_id = t.account_origin_id
LEFT JOIN account_statuses s USING (account_status_id)
WINDOW account AS (PARTITION BY account_origin_id),
       timeline AS (PARTITION BY account_origin_id ORDER BY transaction_date, transaction_id)
