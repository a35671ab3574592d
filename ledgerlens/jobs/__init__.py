"""Batch jobs that execute the plans and write the results."""
