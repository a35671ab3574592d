"""Fraud rules, risk scoring, and the analyses used to tune and review them."""
