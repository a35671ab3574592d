SELECT agence AS branch_name, score_risque_moyen, nb_suspectes FROM vw_fraud_summary
