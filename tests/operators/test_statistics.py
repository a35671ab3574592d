import math
import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerlens import schemas
from ledgerlens.operators.moments import (
    MOMENTS,
    is_outlier,
    may_be_outlier,
    moment_sums,
    with_statistics,
)
from ledgerlens.operators.quantiles import estimated_quantiles, quantiles
from ledgerlens.schemas import MONEY

CENT = Decimal("0.01")
MAX_AMOUNT = Decimal("9999999999999999.99")
QUANTILE_LEVELS = [0, 0.5, 0.9, 0.99, 1]


@pytest.fixture
def amounts(spark, make_frame):
    return lambda values: make_frame(
        spark, [(value,) for value in values], f"amount {MONEY}"
    )


def compute_exact_quantile(values: list[Decimal], level: float) -> Decimal:
    lower_index, fraction = divmod((len(values) - 1) * Decimal(str(level)), 1)
    low, high = (sorted(values) + [0])[int(lower_index) : int(lower_index) + 2]
    return low + (high - low) * fraction


def test_quantiles_are_interpolated(amounts):
    values = [Decimal(value) for value in (1, 2, 3, 4, 10)] + [None]
    assert quantiles(amounts(values), "amount", [0.9]) == [Decimal("7.6")]
    assert quantiles(amounts([None]), "amount", [0.5, 0.9]) == [None, None]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: int(rng.lognormvariate(8, 3)) * rng.choice([1, 1, 1, -1, 0]) * CENT,
        lambda rng: rng.choice([5, 5, 5, 6]) * CENT,
        lambda rng: MAX_AMOUNT
        - rng.choice([rng.randrange(50), rng.randrange(10**15)]) * CENT,
        lambda rng: rng.choice([MAX_AMOUNT, -MAX_AMOUNT]),
    ],
    ids=["long tail", "ties", "huge and close", "extremes"],
)
def test_quantiles_match_exact_reference(amounts, draw):
    rng = random.Random(2)
    values = [draw(rng) for _ in range(1234)]
    expected = [compute_exact_quantile(values, level) for level in QUANTILE_LEVELS]
    assert quantiles(amounts(values), "amount", QUANTILE_LEVELS) == expected
    (estimate,) = quantiles(amounts(values), "amount", [0.9], rank_error=0.02)
    assert (
        compute_exact_quantile(values, 0.88)
        <= estimate
        <= compute_exact_quantile(values, 0.92)
    )


def test_estimated_quantiles_stay_within_input_range(amounts):
    estimates = amounts([MAX_AMOUNT] * 3).agg(estimated_quantiles("amount", [0.5], 100))
    assert estimates.first()[0] == [MAX_AMOUNT]


def exceeds_threshold(amount: Decimal, values: list[Decimal], sigmas: Fraction) -> bool:
    exact_values = list(map(Fraction, values))
    deviation = Fraction(amount) - statistics.mean(exact_values)
    return deviation > 0 and deviation**2 > sigmas**2 * statistics.variance(
        exact_values
    )


def collect_statistics(spark, make_frame, groups, sigmas=3.0):
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    grouped = make_frame(spark, rows, f"key int, amount {MONEY}").groupBy("key")
    stats = with_statistics(grouped.agg(*moment_sums("amount")), sigmas, 5)
    stats = stats.withColumn("next_cent", stats.usual_ceiling + CENT)
    is_boundary = is_outlier("next_cent", sigmas, 5) & ~is_outlier(
        "usual_ceiling", sigmas, 5
    )
    is_boundary &= may_be_outlier("next_cent", sigmas)
    return sorted(stats.withColumn("test_flips_at_ceiling", is_boundary).collect())


@pytest.mark.parametrize("sigmas", ["3", "2.5"])
def test_usual_ceiling_is_largest_non_outlier_amount(spark, make_frame, sigmas):
    rng = random.Random(3)
    groups = [
        [(base + rng.randrange(spread)) * CENT for _ in range(rng.randrange(5, 30))]
        for base in (-700, 0, 1010, 123456789012)
        for spread in (1, 2, 5, 10**4, 10**11)
        for _ in range(20)
    ]
    for values, row in zip(
        groups, collect_statistics(spark, make_frame, groups, float(sigmas))
    ):
        assert not exceeds_threshold(row.usual_ceiling, values, Fraction(sigmas))
        assert exceeds_threshold(row.usual_ceiling + CENT, values, Fraction(sigmas))
        assert row.test_flips_at_ceiling
        assert row.std_amount == pytest.approx(
            float(statistics.stdev(values)), rel=1e-12
        )


def test_statistics_handle_nulls_small_groups_and_extreme_amounts(spark, make_frame):
    groups = [
        [None],
        [CENT],
        [CENT] * 4,
        [MAX_AMOUNT] * 500,
        [CENT] * 500 + [MAX_AMOUNT],
    ]
    empty, single, small, all_max, one_max = collect_statistics(
        spark, make_frame, groups
    )
    assert (empty.mean_amount, empty.std_amount, single.std_amount) == (None, 0, 0)
    assert small.outlier_limit is None and small.usual_ceiling is None
    assert all_max.usual_ceiling == MAX_AMOUNT
    assert CENT < one_max.usual_ceiling < MAX_AMOUNT
    assert all_max.test_flips_at_ceiling and one_max.test_flips_at_ceiling


def test_usual_ceiling_is_exact_for_large_row_counts(spark, make_frame):
    rng = random.Random(5)
    histograms = [{100: 3 * 10**power, 700_002: 10**power} for power in range(6, 13)]
    # With a * a - 1 equal amounts and one different amount, the outlier threshold is a whole cent.
    histograms += [{0: a * a - 1, 7 * a * a: 1} for a in (10**3, 10**5, 10**6)]
    histograms += [
        {base + rng.randrange(spread): rng.randrange(1, 10**power) for _ in range(4)}
        for power in (6, 9, 12)
        for base in (-(10**9), 0, 10**12, 10**17)
        for spread in (1, 3, 10**6, 10**17)
        for _ in range(5)
    ]
    rows = []
    for histogram in histograms:
        n, total, sum_squares = (
            sum(k * cents**p for cents, k in histogram.items()) for p in range(3)
        )
        scaled_margin = math.isqrt(9 * n * (n * sum_squares - total**2) // (n - 1))
        sums = map(Decimal, (total, *divmod(sum_squares, 10**18)))
        rows.append((n, *sums, (total + scaled_margin) // n * CENT))
    assert rows[3][-1] == Decimal("10842.74")
    moments = make_frame(spark, rows, f"{schemas.to_ddl(MOMENTS)}, expected {MONEY}")
    stats = with_statistics(moments, 3.0, 5).withColumn(
        "next_cent", moments.expected + CENT
    )
    is_boundary = is_outlier("next_cent", 3.0, 5) & ~is_outlier("expected", 3.0, 5)
    assert stats.filter(
        is_boundary & (stats.usual_ceiling == stats.expected)
    ).count() == len(rows)
