"""Mean, standard deviation and outlier threshold of monetary amounts, computed from exact sums.

Floating-point variance depends on row order, so an amount exactly on the threshold could be an
outlier in one run but not the next. This module keeps the count, sum and sum of squares as
integers, with amounts in cents. They can be added and subtracted across partitions, time ranges
and micro-batches without rounding error.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.wide_integers import LIMB_BASE, Product, sum_of_products
from ledgerlens.schemas import COUNT, MONEY, ColumnTypes

_INTEGER_DECIMAL = "decimal(38,0)"

# The sum of squares is squares_high * 10^18 + squares_low. In a single column, a hundred of the
# largest amounts would overflow Spark's 38-digit decimal precision.
MOMENTS: ColumnTypes = {
    "amount_count": COUNT,
    "cents_sum": _INTEGER_DECIMAL,
    "squares_high": _INTEGER_DECIMAL,
    "squares_low": _INTEGER_DECIMAL,
}

_MAX_CENTS = 10**18 - 1

# n * sum(x^2) - sum(x)^2, which is n * (n - 1) times the variance. Both forms are exact; the first
# is faster but returns null on overflow.
_DECIMAL_VARIANCE_NUMERATOR = f"""try_subtract(
    try_multiply(amount_count, try_add(try_multiply(squares_high, {LIMB_BASE**2}), squares_low)),
    try_multiply(cents_sum, cents_sum))"""
_VARIANCE_NUMERATOR_TERMS = (
    Product("squares_high", "amount_count", shift=2),
    Product("squares_low", "amount_count"),
    Product("cents_sum", "-cents_sum"),
)
_VARIANCE_NUMERATOR = f"coalesce(double({_DECIMAL_VARIANCE_NUMERATOR}), {sum_of_products(_VARIANCE_NUMERATOR_TERMS)})"

_APPROX_SUM_OF_SQUARES = f"(double(squares_high) * {LIMB_BASE**2} + squares_low)"
_MEAN_CENTS = "try_divide(double(cents_sum), amount_count)"
_STDDEV_CENTS = f"if(amount_count > 1, sqrt({_VARIANCE_NUMERATOR} / amount_count / (amount_count - 1)), 0)"

# Conservative bound on the relative error accumulated by a few double-precision operations.
_ROUNDING_TOLERANCE = 1e-14


def moment_terms(amount: str) -> dict[str, Column]:
    """Return a row's contribution to each of the ``MOMENTS``, or zeros for a null amount."""
    cents = f"coalesce(cast({amount} * 100 as bigint), 0)"
    high = f"({cents} div {LIMB_BASE})"
    low = f"({cents} % {LIMB_BASE})"
    terms = {
        "amount_count": f"cast({amount} is not null as bigint)",
        "cents_sum": f"cast({cents} as decimal(18,0))",
        "squares_high": f"cast({high} * {high} as decimal(18,0))",
        "squares_low": f"cast({low} as decimal(9,0)) * cast(2 * {cents} - {low} as decimal(19,0))",
    }
    return {name: F.expr(term) for name, term in terms.items()}


def moment_sums(amount: str) -> list[Column]:
    """Return the aggregate expressions for a group's ``MOMENTS``."""
    return [F.sum(term).alias(name) for name, term in moment_terms(amount).items()]


def _outlier_margin_sql(cents: str, stddev: str, sigmas: float) -> str:
    """Build SQL for the outlier threshold minus an amount, in cents.

    The sign is exact for any row count. Where rounding could affect it, the two distances from
    the mean are squared before subtracting. That expands to an integer expression with no
    division or square root.
    """
    sigmas_squared = Fraction(str(sigmas)) ** 2
    excess = f"(cast({cents} as decimal(19,0)) * amount_count - cents_sum)"
    scaled_dof = f"((amount_count - 1) * {sigmas_squared.denominator}BD)"
    scale = f"amount_count * {sigmas_squared.numerator}BD"
    threshold_terms = (term._replace(third=scale) for term in _VARIANCE_NUMERATOR_TERMS)
    diff_of_squares = sum_of_products(
        [*threshold_terms, Product(excess, f"-{excess}", scaled_dof)]
    )

    max_distance = f"({sigmas}D * {stddev})"
    distance = f"(double({excess}) / amount_count)"
    return f"""if(
        {distance} <= 0 or abs({max_distance} - {distance}) > {_ROUNDING_TOLERANCE} * {distance},
        {max_distance} - {distance},
        {diff_of_squares} / {scaled_dof} / pow(amount_count, 2) / ({max_distance} + {distance}))"""


def is_outlier(amount: str, sigmas: float, min_count: int) -> Column:
    """Flag amounts over ``sigmas`` standard deviations above the mean of the row's ``MOMENTS``."""
    margin = _outlier_margin_sql(f"cast({amount} * 100 as bigint)", "deviation", sigmas)
    exceeds_threshold = F.expr(
        f"exists(array({_STDDEV_CENTS}), deviation -> {margin} < 0)"
    )
    is_candidate = (F.col("amount_count") >= min_count) & may_be_outlier(amount, sigmas)
    return F.when(is_candidate, exceeds_threshold).otherwise(False)


def may_be_outlier(amount: str, sigmas: float) -> Column:
    """Return a cheap floating-point prefilter, with enough tolerance to avoid false negatives."""
    excess = f"(double({amount}) * 100 * amount_count - cents_sum)"
    min_variance_numerator = (
        f"(amount_count * {_APPROX_SUM_OF_SQUARES} * (1 - 1e-9) - pow(cents_sum, 2))"
    )
    return F.expr(f"pow({excess}, 2) >= {sigmas**2} * {min_variance_numerator}")


def with_statistics(moments: DataFrame, sigmas: float, min_count: int) -> DataFrame:
    """Add statistics derived from each row's ``MOMENTS`` columns.

    Returns:
        The input with four more columns. ``mean_amount`` is null if there are no amounts.
        ``std_amount`` is the sample standard deviation, or 0 for fewer than two amounts.
        ``outlier_limit`` is the mean plus ``sigmas`` standard deviations, and ``usual_ceiling``
        is that limit rounded down to whole cents; both are null for fewer than ``min_count``
        amounts. Compare amounts against ``usual_ceiling``, which resolves borderline cases with
        integer arithmetic.
    """
    has_limit = f"amount_count >= {min_count}"
    margin = _outlier_margin_sql("_nearest", "_deviation", sigmas)
    ceiling_cents = (
        f"least({_MAX_CENTS}, _nearest + floor(least({margin}, {_MAX_CENTS})))"
    )
    limit_cents = f"({_MEAN_CENTS} + {sigmas} * _deviation)"
    return (
        moments.selectExpr("*", f"{_STDDEV_CENTS} as _deviation")
        .selectExpr("*", f"floor(least({_MAX_CENTS}, {limit_cents} + 0.5)) as _nearest")
        .selectExpr(
            *moments.columns,
            f"{_MEAN_CENTS} / 100 as mean_amount",
            "_deviation / 100 as std_amount",
            f"if({has_limit}, {limit_cents} / 100, null) as outlier_limit",
            f"if({has_limit}, cast({ceiling_cents} * 0.01 as {MONEY}), null) as usual_ceiling",
        )
    )
