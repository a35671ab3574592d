SELECT * EXCLUDE (is_total) FROM headline_measures WHERE NOT is_total
