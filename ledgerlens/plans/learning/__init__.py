"""Machine learning models trained on the cleaned and scored tables."""
