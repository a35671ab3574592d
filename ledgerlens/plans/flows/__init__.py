"""Analysis of fund flows between accounts."""
