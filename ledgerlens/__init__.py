"""Cleaning, fraud scoring and reporting for a retail bank's data, on Apache Spark."""

__version__ = "0.1.0"
