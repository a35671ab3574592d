"""Readers and writers for raw files, stored tables, databases and CSV exports."""
