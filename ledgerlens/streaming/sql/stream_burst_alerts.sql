SELECT * FROM trailing_hour_counts WHERE trailing_count > 5
