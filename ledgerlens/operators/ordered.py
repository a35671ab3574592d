"""Exact window functions over groups that are too large for one task.

``Window.partitionBy(account)`` sends an account's whole history to one task, and a payout
account can hold a third of the bank's rows, possibly all with the same timestamp.
``OrderedGroups`` samples the rows, range-partitions each large group into slices by sort order,
and runs the window per slice. The result always matches the plain window:

* Running aggregates are merged with the subtotal of all preceding slices.
* For lags, the last rows of each slice are replicated to the start of the next.
* For group sums, split groups are aggregated separately and their sums are broadcast.

Groups of normal size stay in a single slice and incur none of this overhead.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgerlens.functions.columns import ColumnOrName, null_to_false
from ledgerlens.operators import sizing
from ledgerlens.operators.joins import join_group_metrics, key_hash_in

# These cap the sample size, boundary count and broadcast subtotals regardless of row count.
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
_SAMPLED_ROWS_PER_SLICE = 100

# On-disk bytes. A task's rows take many times this size when sorted in memory.
_SORTED_BYTES_PER_TASK = 4 << 20

_SLICE = "_slice"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class RunningAggregate(NamedTuple):
    """An aggregate and the function that merges two of its partial results."""

    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    value: ColumnOrName


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative sum through the current row; null until the first non-null value."""
    return RunningAggregate(
        F.sum, lambda left, right: F.coalesce(left + right, left, right), value
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative minimum through the current row."""
    return RunningAggregate(F.min, F.least, value)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative maximum through the current row."""
    return RunningAggregate(F.max, F.greatest, value)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries that split large groups into slices.

    Attributes:
        marks: Sorted JSON objects of group keys and sort values. Each boundary has two: the start
            of the overlap replicated to the next slice, and the boundary itself.
    """

    marks: Sequence[str]
    in_cut_group: Column

    def count_marks(
        self,
        df: DataFrame,
        output_col: str,
        compare: Callable[[Column, Column], Column],
        columns: Sequence[str],
    ) -> DataFrame:
        """Add the number of marks for which ``compare(columns, mark)`` holds; 0 in unsplit groups.

        The binary search is unrolled into one projection per result bit so that it stays in
        generated code. Each step embeds only the marks it can probe.
        """
        df = df.withColumns(
            {
                output_col: F.lit(0),
                "_place": F.when(self.in_cut_group, F.struct(*columns)),
            }
        )
        array_type = ArrayType(df.schema["_place"].dataType)
        for bit in reversed(range(len(self.marks).bit_length())):
            midpoints = ",".join(self.marks[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint = F.get(
                F.from_json(F.lit(f"[{midpoints}]"), array_type, _JSON_OPTIONS),
                output_col,
            )
            is_past_midpoint = null_to_false(compare(F.col("_place"), midpoint))
            df = df.withColumn(
                output_col, F.col(output_col) * 2 + is_past_midpoint.cast("int")
            )
        return df.drop("_place")


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], overlap: int = 0
) -> _SliceBoundaries | None:
    """Choose boundaries from a sample so that no slice greatly exceeds the target size.

    The sample is a subset of the input, so stepping back ``overlap`` sampled rows from a boundary
    always covers at least ``overlap`` input rows.
    """
    if sizing.too_small_for_skew(df):
        return None
    spark = df.sparkSession
    num_partitions = sizing.partitions_for(df, _SORTED_BYTES_PER_TASK)
    num_slices = min(num_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)
    rows_per_slice = max(df.count() // num_slices, sizing.hot_group_rows(spark))
    samples_per_slice = max(min(rows_per_slice, _SAMPLED_ROWS_PER_SLICE), 2 * overlap)

    sort_keys = df.select(F.xxhash64(*keys), F.struct(*keys, *order_by)).toDF(
        "key_hash", "place"
    )
    sample = sort_keys.filter(
        f"pmod(xxhash64(place), {max(1, rows_per_slice // samples_per_slice)}) = 0"
    )
    window = Window.partitionBy(*(f"place.{key}" for key in keys)).orderBy("place")
    boundaries = sample.withColumns(
        {
            "rank": F.row_number().over(window),
            "start": F.lag("place", overlap).over(window),
        }
    ).filter(f"rank % {samples_per_slice} = 0")
    sorted_marks = F.expr("sort_array(flatten(collect_list(array(start, place))))")
    json_marks = F.transform(sorted_marks, lambda mark: F.to_json(mark, _JSON_OPTIONS))
    marks, key_hashes = boundaries.agg(json_marks, F.collect_set("key_hash")).first()
    return _SliceBoundaries(marks, key_hash_in(keys, key_hashes)) if marks else None


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows with chainable window operations that share one shuffle.

    Example::

        history = OrderedGroups.of(payments, ["account"], ["time", "id"])
        history.with_running({"spent": running_sum("amount")}).rows
    """

    _source: DataFrame
    _sliced: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _cuts: _SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lags: Mapping[str, tuple[str, int]] | None = None,
    ) -> OrderedGroups:
        """Sample ``df`` and split its large groups into slices.

        Args:
            df: Scanned more than once, so it should be stored, staged or cheap to recompute.
            keys: Grouping columns. Null keys form their own group.
            order_by: Sort columns, ascending with nulls first. There must be no ties in a group.
            lags: Maps each lag column to add to its ``(source column, offset)``.
        """
        lags = lags or {}
        boundaries = _find_slice_boundaries(
            df, keys, order_by, max((offset for _, offset in lags.values()), default=0)
        )
        groups = cls(df, df, keys, order_by, boundaries)
        lag_cols = {
            name: F.lag(*lag).over(groups._within_slice) for name, lag in lags.items()
        }
        if not boundaries:
            partitioned = groups._dealt(df) if lags else df
            return replace(groups, _sliced=partitioned.withColumns(lag_cols))

        df = boundaries.count_marks(df, "_marks", operator.ge, [*keys, *order_by])
        slice_id = F.expr("_marks div 2")
        if lags:
            overlapping_slice_ids = F.expr(
                "explode(sequence(_marks div 2, (_marks + 1) div 2))"
            )
            df = groups._dealt(
                df.withColumn(_SLICE, overlapping_slice_ids)
            ).withColumns(lag_cols)
            df = df.filter(F.col(_SLICE) == slice_id)
        else:
            df = df.withColumn(_SLICE, slice_id)
        return replace(groups, _sliced=df.drop("_marks"))

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return self._sliced.drop(_SLICE)

    def slice_sizes(self) -> DataFrame:
        """Count the rows in each slice to check for skew."""
        return self._sliced.groupBy(*self._slice_keys).count()

    def with_running(self, aggregates: Mapping[str, RunningAggregate]) -> OrderedGroups:
        """Add each named cumulative aggregate over the group, including the current row."""
        window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self._sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        if not self._cuts:
            return replace(self, _sliced=df)

        carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        preceding_totals = F.broadcast(self._before_each_slice(carry_aggs))
        df = join_group_metrics(df, preceding_totals, self._slice_keys)
        merged = {
            name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in aggregates.items()
        }
        return replace(self, _sliced=df.withColumns(merged).drop(*carry_aggs))

    def with_sums(self, terms: Mapping[str, Column]) -> OrderedGroups:
        """Add each named term's sum over the whole group, reusing the window's shuffle.

        Args:
            terms: Expressions over the columns of the DataFrame passed to ``of``.
        """
        slice_window = Window.partitionBy(*self._slice_keys)
        df = self._sliced.withColumns(
            {name: F.sum(term).over(slice_window) for name, term in terms.items()}
        )
        if not self._cuts:
            return replace(self, _sliced=df)

        total_cols = {name: f"_whole_{name}" for name in terms}
        split_group_totals = (
            self._source.filter(self._cuts.in_cut_group)
            .groupBy(*self._keys)
            .agg(*(F.sum(term).alias(total_cols[name]) for name, term in terms.items()))
        )
        df = join_group_metrics(df, F.broadcast(split_group_totals), self._keys)
        sums = {name: F.coalesce(total_cols[name], name) for name in terms}
        return replace(self, _sliced=df.withColumns(sums).drop(*total_cols.values()))

    def with_group_columns(self, table: DataFrame) -> OrderedGroups:
        """Left-join a table with one row per group, without reshuffling the grouped rows.

        A table too large to broadcast is shuffled, with each row replicated to its group's slices.
        """
        keys = self._keys
        if sizing.fits_broadcast(table):
            table = F.broadcast(table)
        elif self._cuts:
            table = self._cuts.count_marks(table, "_first", operator.gt, keys)
            table = self._cuts.count_marks(table, "_last", operator.ge, keys)
            slice_ids = F.expr("explode(sequence(_first div 2, _last div 2))")
            table = table.withColumn(_SLICE, slice_ids).drop("_first", "_last")
            keys = self._slice_keys
        return replace(self, _sliced=self._sliced.join(table, list(keys), "left"))

    @property
    def _slice_keys(self) -> list[str]:
        return [*self._keys, _SLICE] if self._cuts else list(self._keys)

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self._order)

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition a large input so that the window's sort does not spill."""
        num_partitions = sizing.min_partitions_for(self._sliced, _SORTED_BYTES_PER_TASK)
        spark = df.sparkSession
        if num_partitions <= min(
            sizing.shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        ):
            return df
        return df.repartition(num_partitions, *self._slice_keys)

    def _before_each_slice(
        self, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Aggregate over preceding slices in split groups, giving at most two rows per boundary."""
        subtotals = (
            self._sliced.filter(self._cuts.in_cut_group)
            .groupBy(*self._slice_keys)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        group_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        return subtotals.withColumns(
            {
                name: agg.aggregate(name).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
