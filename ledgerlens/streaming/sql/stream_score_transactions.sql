SELECT * FROM scores_against_earlier_years WHERE fraud_risk_score >= 50
