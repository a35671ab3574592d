-- The rows of the four detail views, each with the customer attributes that reach it.
WITH owned_accounts AS (
    SELECT account_id, type_client, pays, statut_compte, balance
    FROM vw_dim_account LEFT JOIN vw_dim_customer_360 USING (customer_id)
)
SELECT type_client, pays, customer_id FROM vw_dim_customer_360
UNION ALL BY NAME
SELECT * FROM owned_accounts
UNION ALL BY NAME
SELECT type_client, pays, statut_pret, principal_amount, interest_rate
FROM vw_fact_loans LEFT JOIN owned_accounts USING (account_id)
UNION ALL BY NAME
SELECT type_client, pays, t.*
FROM vw_fact_transactions t LEFT JOIN owned_accounts ON account_id = account_origin_id
