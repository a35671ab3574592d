"""Shared definition of a non-performing loan for KPIs, exposures and models."""

from pyspark.sql import Column

from ledgerlens.functions.columns import ColumnOrName
from ledgerlens.functions.text import contains_any

# A loan is non-performing if its status name contains any of these keywords.
NON_PERFORMING_WORDS = ("overdue", "default")


def is_non_performing(status_name: ColumnOrName = "status_name") -> Column:
    """Return true if the loan is overdue or in default; false when the status is unknown."""
    return contains_any(status_name, NON_PERFORMING_WORDS)
