WITH cents AS (
    SELECT (principal_amount::DECIMAL(30, 2) * 100)::HUGEINT AS principal,
           regexp_matches(status_name, 'overdue|default', 'i') AS is_bad
    FROM clean_loans
    JOIN loan_statuses USING (loan_status_id)
)
SELECT (sum(if(is_bad, principal, 0)) * 100000 // nullif(sum(principal), 0) * 0.001)::DECIMAL(28, 2)
           AS npl_ratio_pct
FROM cents
