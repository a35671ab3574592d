SELECT 'vw_fact_transactions' AS dataset,
       'transaction_id,transaction_date,annee_mois,amount,type_transaction,agence,'
       || 'account_origin_id,account_destination_id,is_weekend,is_night,is_self_transfer,'
       || 'fraud_risk_score,is_suspected_fraud' AS header,
       count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS money_total
FROM vw_fact_transactions
UNION ALL
SELECT 'vw_dim_customer_360',
       'customer_id,nom_complet,date_of_birth,type_client,ville,pays,nb_comptes,balance_totale',
       count(*), sum(balance_totale)::DECIMAL(28, 2)
FROM vw_dim_customer_360
UNION ALL
SELECT 'vw_dim_account', 'account_id,customer_id,type_compte,statut_compte,balance,opening_date',
       count(*), sum(balance)::DECIMAL(28, 2)
FROM vw_dim_account
UNION ALL
SELECT 'vw_fact_loans',
       'loan_id,account_id,customer_id,statut_pret,principal_amount,interest_rate,start_date,'
       || 'estimated_end_date',
       count(*), sum(principal_amount)::DECIMAL(28, 2)
FROM vw_fact_loans
UNION ALL
SELECT 'vw_kpi_monthly_summary',
       'annee_mois,nb_transactions,montant_total,montant_moyen,nb_suspectes,taux_fraude_pct',
       count(*), sum(montant_total)::DECIMAL(28, 2)
FROM vw_kpi_monthly_summary
UNION ALL
SELECT 'vw_fraud_summary',
       'agence,nb_transactions,nb_suspectes,score_risque_moyen,montant_suspect_total',
       count(*), sum(montant_suspect_total)::DECIMAL(28, 2)
FROM vw_fraud_summary
UNION ALL
SELECT 'dim_date',
       'date_key,year,month,month_name,day,day_of_week,day_name,quarter,is_weekend,annee_mois',
       count(*), NULL
FROM dim_date
