"""Banking business logic as DataFrame transformations, with one package per subject area.

Each package has a ``queries`` module, whose functions run that logic on a directory of raw
Parquet tables, and most have an ``sql`` directory with equivalent queries in plain SQL.
"""
