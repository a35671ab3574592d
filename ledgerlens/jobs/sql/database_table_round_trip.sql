SELECT * EXCLUDE (source_seq) FROM first_transaction_copies
