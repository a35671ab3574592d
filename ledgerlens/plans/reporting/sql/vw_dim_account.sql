SELECT account_id, customer_id, type_name AS type_compte, status_name AS statut_compte, balance,
       opening_date
FROM clean_accounts
JOIN account_types USING (account_type_id)
JOIN account_statuses USING (account_status_id)
