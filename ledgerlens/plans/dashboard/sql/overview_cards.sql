SELECT total_balance, customer_count, account_count, transaction_count
FROM headline_measures WHERE is_total
