"""Quantiles of a decimal column that scale to any row count."""

import math
from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first histogram is log-scaled for long-tailed amounts and needs under 19,000 buckets for the
# full money range. Later passes split individual buckets into equal-width sub-buckets.
_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_RANGE = 4096


class _Bucket(NamedTuple):
    low: Decimal
    high: Decimal
    rows: int


class _RankSearch(NamedTuple):
    """The bucket containing a target value, and the value's zero-based ``rank`` within it."""

    bucket: _Bucket
    rank: int


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], rank_error: float = 0
) -> list[Decimal | None]:
    """Return exact, linearly interpolated quantiles, each ``None`` if there are no values.

    Spark's ``percentile`` collects every distinct value in one task. This instead locates the
    target ranks by refining small histograms, usually in two single-column scans. The data is
    not sorted and only bucket counts are shuffled.

    Args:
        rank_error: Allowed rank error as a fraction of the row count, which can save a scan.
    """
    value = F.col(column)
    values = df.select(column).filter(value.isNotNull())
    as_double = value.cast("double")
    buckets = _histogram(
        values,
        F.floor(
            F.signum(as_double) * F.log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT
        ),
    )
    if not buckets:
        return [None] * len(probabilities)

    row_count = sum(bucket.rows for bucket in buckets)
    full_range = _Bucket(buckets[0].low, buckets[-1].high, row_count)
    positions = [
        (row_count - 1) * Decimal(str(probability)) for probability in probabilities
    ]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    searches = {rank: _RankSearch(full_range, rank) for rank in ranks}
    while True:
        searches = {
            rank: _narrow_search(search, buckets) for rank, search in searches.items()
        }
        buckets_to_split = {
            bucket
            for bucket, _ in searches.values()
            if bucket.low < bucket.high and bucket.rows > rank_error * row_count
        }
        if not buckets_to_split:
            break
        buckets = _histogram(
            values, _equal_width_buckets(value, sorted(buckets_to_split))
        )

    def interpolate(position: Decimal) -> Decimal:
        lower, upper = (
            searches[round_fn(position)].bucket.low
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (position % 1)

    return [interpolate(position) for position in positions]


def _histogram(values: DataFrame, bucket_id: Column) -> list[_Bucket]:
    """Count the values per bucket, excluding those with a null bucket id."""
    (column,) = values.columns
    bucketed = values.withColumn("_bucket", bucket_id).filter("_bucket is not null")
    counts = bucketed.groupBy("_bucket").agg(F.min(column), F.max(column), F.count("*"))
    return sorted(_Bucket(*row[1:]) for row in counts.collect())


def _equal_width_buckets(value: Column, ranges: Sequence[_Bucket]) -> Column:
    """Split each range into equal-width buckets with ids that are unique across ranges."""
    bucket_exprs = []
    for index, (low, high, _) in enumerate(ranges):
        normalized = (value - low).cast("double") / float(high - low)
        bucket_id = F.floor((normalized + 2 * index) * _BUCKETS_PER_RANGE)
        bucket_exprs.append(F.when(value.between(low, high), bucket_id))
    return F.coalesce(*bucket_exprs)


def _narrow_search(search: _RankSearch, buckets: Sequence[_Bucket]) -> _RankSearch:
    """Narrow a search to the bucket containing its rank, if the histogram covers it."""
    rank = search.rank
    for bucket in buckets:
        if search.bucket.low <= bucket.low <= search.bucket.high:
            if rank < bucket.rows:
                return _RankSearch(bucket, rank)
            rank -= bucket.rows
    return search


def estimated_quantiles(
    column: str, probabilities: Sequence[float], accuracy: int
) -> Column:
    """Build an aggregate for approximate money quantiles with rank error at most ``1 / accuracy``.

    The sketch uses doubles, which lose cent precision for very large amounts, so estimates are
    clamped to the true minimum and maximum.
    """

    def clamp(estimate: Column) -> Column:
        return F.greatest(
            F.min(column), F.least(F.max(column), estimate.cast("decimal(38,2)"))
        )

    estimates = F.percentile_approx(
        F.col(column).cast("double"), list(probabilities), accuracy
    )
    return F.transform(estimates, clamp)
