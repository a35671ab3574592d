SELECT DISTINCT r.address_id, street.clean_value AS street, city.clean_value AS city,
       country.clean_value AS country
FROM raw_addresses r
JOIN text_fields street ON street.source_seq = r.source_seq AND street.column_name = 'street'
JOIN text_fields city ON city.source_seq = r.source_seq AND city.column_name = 'city'
JOIN text_fields country ON country.source_seq = r.source_seq AND country.column_name = 'country'
