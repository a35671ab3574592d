"""Constants for commonly used transaction column names."""

ID = "transaction_id"
ORIGIN = "account_origin_id"
DESTINATION = "account_destination_id"
TIME = "transaction_date"
SCORE = "fraud_risk_score"

# The transaction columns required by the fraud rules.
EVIDENCE_COLUMNS = (ID, ORIGIN, TIME, "amount", "is_night", "is_self_transfer")
