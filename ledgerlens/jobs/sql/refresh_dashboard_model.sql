SELECT * EXCLUDE (is_total, type_client) FROM headline_measures WHERE is_total
