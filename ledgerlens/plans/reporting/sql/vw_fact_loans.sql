SELECT loan_id, account_id, customer_id, status_name AS statut_pret, principal_amount,
       interest_rate, start_date, estimated_end_date
FROM clean_loans
JOIN loan_statuses USING (loan_status_id)
JOIN clean_accounts USING (account_id)
