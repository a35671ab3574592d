"""Cleaning of raw text into typed, deduplicated tables with data quality flags."""
