SELECT * FROM text_fields WHERE raw_value IS DISTINCT FROM clean_value
