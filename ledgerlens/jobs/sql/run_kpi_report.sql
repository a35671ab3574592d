WITH figures(kpi, label_1, label_2, metric, figure) AS (
    SELECT 'kpi_portfolio_overview', NULL, NULL, metric, figure
    FROM kpi_portfolio_overview UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_clients, nb_comptes, balance_totale, balance_moyenne_compte))
    UNION ALL
    SELECT 'kpi_balance_by_type_status', type_compte, statut_compte, metric, figure
    FROM kpi_balance_by_type_status UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_comptes, balance_totale, balance_moyenne))
    UNION ALL
    SELECT 'kpi_account_status_share', statut_compte, NULL, metric, figure
    FROM kpi_account_status_share UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_comptes, pct_du_total))
    UNION ALL
    SELECT 'kpi_loan_portfolio', statut_pret, NULL, metric, figure
    FROM kpi_loan_portfolio UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_prets, encours_total, taux_interet_moyen_pct, pct_du_portefeuille))
    UNION ALL
    SELECT 'kpi_npl_ratio', NULL, NULL, metric, figure
    FROM kpi_npl_ratio UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        npl_ratio_pct))
    UNION ALL
    SELECT 'kpi_monthly_transactions', mois, NULL, metric, figure
    FROM kpi_monthly_transactions UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_transactions, montant_total, montant_moyen))
    UNION ALL
    SELECT 'kpi_transactions_by_type', type_transaction, NULL, metric, figure
    FROM kpi_transactions_by_type UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_transactions, montant_total, montant_moyen))
    UNION ALL
    SELECT 'kpi_top_customers', customer_id::TEXT, NULL, metric, figure
    FROM kpi_top_customers UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_comptes, balance_totale))
    UNION ALL
    SELECT 'kpi_branch_performance', branch_name, NULL, metric, figure
    FROM kpi_branch_performance UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_transactions, montant_total, montant_moyen))
    UNION ALL
    SELECT 'kpi_fraud_rate', NULL, NULL, metric, figure
    FROM kpi_fraud_rate UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        total_transactions, nb_suspectes, taux_fraude_pct, montant_suspect_total))
    UNION ALL
    SELECT 'kpi_rule_hits', regle, NULL, metric, figure
    FROM kpi_rule_hits UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        occurrences))
    UNION ALL
    SELECT 'kpi_top_risky_transactions', transaction_id::TEXT, NULL, metric, figure
    FROM kpi_top_risky_transactions UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        amount, fraud_risk_score))
    UNION ALL
    SELECT 'kpi_branch_risk', branch_name, NULL, metric, figure
    FROM kpi_branch_risk UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        score_risque_moyen, nb_suspectes))
    UNION ALL
    SELECT 'kpi_customer_segments', type_client, NULL, metric, figure
    FROM kpi_customer_segments UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_clients, balance_totale, balance_moyenne))
    UNION ALL
    SELECT 'kpi_new_accounts', mois_ouverture, NULL, metric, figure
    FROM kpi_new_accounts UNPIVOT INCLUDE NULLS (figure FOR metric IN (
        nb_nouveaux_comptes))
)
SELECT kpi, label_1, label_2, metric, figure::DECIMAL(31, 3) AS metric_value FROM figures
