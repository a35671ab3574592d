"""Parsing and decimal arithmetic for monetary amounts and rates, avoiding floating-point error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName, as_column
from ledgerlens.schemas import MONEY, MONEY_TOTAL

_PLAIN_NUMBER_PATTERN = r"^-?\d++(?:\.\d++)?\z"
_GENERAL_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Magnitudes that underflow and overflow every decimal type.
_MIN_MAGNITUDE = 1e-40
_MAX_MAGNITUDE = 1e40

# Wide enough for any sum of amounts or rates.
_OPERAND_TYPE = "decimal(36,6)"


def parse_number(text: ColumnOrName, decimal_type: str = MONEY) -> Column:
    """Parse a decimal string, ignoring commas and spaces: ``1,234.50`` and ``12,5`` (125).

    The value is rounded half away from zero. Non-numeric strings and values that overflow
    ``decimal_type`` become null and never fail the job.
    """
    text = as_column(text)
    stripped = F.translate(text, ", ", "")
    # Casting 1e-999999999 or 1e999999999 to decimal would expand all of its digits.
    magnitude = F.abs(stripped.try_cast("double"))
    bounded = F.when(magnitude < _MIN_MAGNITUDE, "0").when(
        magnitude < _MAX_MAGNITUDE, stripped
    )
    normalized = F.when(stripped.rlike(_GENERAL_NUMBER_PATTERN), bounded)
    return (
        F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .otherwise(normalized)
        .try_cast(decimal_type)
    )


def decimal_literal(value: float) -> Column:
    """Convert a float such as 0.9 to a decimal literal, so threshold comparisons are exact."""
    return F.lit(Decimal(str(value)))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts or subtotals; null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def null_to_zero(col: ColumnOrName) -> Column:
    """Replace null with zero, preserving the data type."""
    return F.coalesce(col, F.lit(0))


def decimal_divide(
    dividend: ColumnOrName, divisor: ColumnOrName, decimal_type: str
) -> Column:
    """Divide exactly and round once, half away from zero; null when the divisor is null or 0.

    Spark rounds the quotient of two high-precision decimals to six places, and double rounding
    can change the last digit. Subtracting the remainder beyond the fourth decimal place first
    makes the division exact. The scale of ``decimal_type`` must be at most three.
    """
    dividend = as_column(dividend).cast(_OPERAND_TYPE)
    divisor = as_column(divisor).cast(MONEY_TOTAL)
    remainder = F.try_mod(dividend, divisor * decimal_literal(0.0001))
    return F.try_divide(dividend - remainder, divisor).cast(decimal_type)


def percentage(part: ColumnOrName, total: ColumnOrName, decimal_type: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded as in ``decimal_divide``."""
    return decimal_divide(as_column(part) * 100, total, decimal_type)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded ratio as a double; null if an operand is null or the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def log_scale(col: ColumnOrName) -> Column:
    """Apply ``ln(1 + col)`` to reduce right skew. Negative values map to 0; null stays null."""
    col = as_column(col)
    return F.log1p(F.when(col < 0, 0).otherwise(col))
