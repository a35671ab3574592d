"""Data quality reporting: issue counts, audits, profiling and quarantined records."""
