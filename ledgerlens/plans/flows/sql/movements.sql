-- Positive amounts that go from one account to another at a known time.
SELECT * FROM score_transactions
WHERE transaction_date IS NOT NULL AND amount > 0 AND account_origin_id <> account_destination_id
