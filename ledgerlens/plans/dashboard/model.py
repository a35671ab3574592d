"""Measure evaluation over the dashboard's star schema.

Groupings and filters propagate from parent to child only: from customers to their accounts, and
from accounts to their loans and outgoing transactions. So a branch filter applies to transactions
but not to balances or loans, and a measure repeats across groupings that do not apply to it. Loans
and transactions are never joined to each other; each table is aggregated separately.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.bank import BankTables
from ledgerlens.fields import ID
from ledgerlens.functions.columns import all_of
from ledgerlens.operators.joins import (
    join_group_metrics,
    lookup_join,
    lookup_join_all,
    union_all,
)
from ledgerlens.operators.profiling import count_duplicates, count_issues
from ledgerlens.operators.staging import stage
from ledgerlens.plans.dashboard import measures as m
from ledgerlens.plans.dashboard.periods import period_amounts
from ledgerlens.plans.reporting.calendar import calendar_fields, dim_date
from ledgerlens.plans.reporting.views import VIEWS, enrich_transactions
from ledgerlens.sources.warehouse import Warehouse

_MONTH_COLUMNS = ("transaction_year", "transaction_month")


class DuplicateKeyError(ValueError):
    """A dimension table has duplicate keys, so measures would double-count rows."""


@dataclass(frozen=True)
class Between:
    """An inclusive range filter."""

    first: Any
    last: Any


Filters = Mapping[str, Between | Collection[Any]]


@dataclass(frozen=True)
class _Selection:
    """The grouping attributes and filters of a dashboard visual."""

    by: Sequence[str]
    filters: Filters
    keep_empty_groups: bool
    fill_periods: bool

    def restricted_to(self, attributes: Collection[str]) -> _Selection:
        by = [name for name in self.by if name in attributes]
        filters = {
            name: allowed
            for name, allowed in self.filters.items()
            if name in attributes
        }
        return replace(self, by=by, filters=filters)

    def without(self, attributes: Collection[str | None]) -> _Selection:
        return self.restricted_to(self.attributes - set(attributes))

    @property
    def attributes(self) -> set[str]:
        return {*self.by, *self.filters}

    @property
    def condition(self) -> Column:
        return all_of(
            _matches_values(F.col(name), allowed)
            for name, allowed in self.filters.items()
        )


def _matches_values(column: Column, allowed: Between | Collection[Any]) -> Column:
    if isinstance(allowed, Between):
        return column.between(allowed.first, allowed.last)
    allowed = [allowed] if isinstance(allowed, str) else list(allowed)
    return column.isin(allowed) | (column.isNull() & F.lit(None in allowed))


def _month_partition_filter(filters: Filters) -> Column:
    """Translate date filters into a predicate on the partition columns, for partition pruning."""
    month_start = F.make_date(*_MONTH_COLUMNS, F.lit(1))
    fields = calendar_fields(month_start)
    conditions = [
        _matches_values(fields[n], filters[n])
        for n in m.MONTH_ATTRIBUTES
        if n in filters
    ]
    if "date_key" in filters:
        days = F.coalesce(
            F.sequence(month_start, F.last_day(month_start)), F.array(month_start)
        )
        conditions.append(
            F.exists(days, lambda day: _matches_values(day, filters["date_key"]))
        )
    return all_of(conditions)


def _sum_by_keys(
    df: DataFrame, keys: Sequence[str], measure_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measure_cols))


def _apply_filters(
    df: DataFrame, measure_cols: Sequence[str], selection: _Selection
) -> DataFrame:
    """Drop rows that fail the filters, or null their measures when keeping empty groups."""
    if selection.filters and selection.keep_empty_groups:
        return df.withColumns(
            {name: F.when(selection.condition, F.col(name)) for name in measure_cols}
        )
    return df.filter(selection.condition) if selection.filters else df


class DashboardModel:
    """Evaluates measures over the four detail views and the date dimension.

    Example::

        DashboardModel.of(bank).evaluate(
            ["total_amount", "fraud_rate", "npl_ratio"],
            by=["pays"],
            filters={"year": [2023], "type_transaction": ["Wire"]},
        )
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        read_unscored: Callable[[], DataFrame] | None = None,
    ) -> None:
        """``read_unscored`` loads the transactions for measures that need no fraud scores."""
        self.table = cache(read_table)
        self._unscored = cache(read_unscored or (lambda: self.table(m.TRANSACTIONS)))

    @classmethod
    def of(cls, bank: BankTables) -> DashboardModel:
        """Build the model directly from a bank's tables."""
        builders = {
            **VIEWS,
            m.TRANSACTIONS: lambda bank: enrich_transactions(bank.scores, bank),
            schemas.CALENDAR_TABLE: lambda bank: dim_date(bank.history),
        }
        return cls(
            lambda name: builders[name](bank),
            lambda: enrich_transactions(bank.movements, bank),
        )

    @classmethod
    def from_exports(cls, warehouse: Warehouse) -> DashboardModel:
        """Build the model from the published CSV exports."""
        table_schemas = {
            **schemas.VIEW_SCHEMAS,
            schemas.CALENDAR_TABLE: schemas.CALENDAR_SCHEMA,
        }
        return cls(lambda name: warehouse.read_export(name, table_schemas[name]))

    def check_keys(self) -> None:
        """Raise ``DuplicateKeyError`` unless the customer, account and date keys are unique."""
        duplicate_counts_df = union_all(
            count_issues(self.table(table), {table: count_duplicates([key])})
            for table, key in m.UNIQUE_KEYS.items()
        )
        duplicates_by_table = dict(
            duplicate_counts_df.filter("issue_count > 0").collect()
        )
        if duplicates_by_table:
            raise DuplicateKeyError(
                f"Rows that repeat a key, per table: {duplicates_by_table}"
            )

    def evaluate(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        filters: Filters | None = None,
        keep_empty_groups: bool = False,
        fill_periods: bool = False,
    ) -> DataFrame:
        """Compute measures for each group in the data, or a single row if there is no grouping.

        Args:
            measures: Names from ``measures.MEASURES``.
            by: Attributes to group by. Rows with no match in an attribute's table fall into
                its null group.
            filters: For each attribute, a ``Between`` or the values to keep.
            keep_empty_groups: Also return groups that have no rows after filtering.
            fill_periods: With a time measure, give every group a row in every period. Otherwise
                a group appears only where the period or its comparison period has transactions.
        """
        selection = _Selection(list(by), filters or {}, keep_empty_groups, fill_periods)
        _validate_names(measures, selection)
        base_measures = m.resolve_base_measures(measures)
        agg_dfs = list(self._results(base_measures, selection))
        full_grain_dfs = [
            agg_df for agg_df in agg_dfs if set(by) <= set(agg_df.columns)
        ]
        if full_grain_dfs:
            union_df = union_all(full_grain_dfs)
            df = _sum_by_keys(
                union_df,
                by,
                [name for name in base_measures if name in union_df.columns],
            )
        else:
            df = self._groups(selection)
        for agg_df in agg_dfs:
            if not set(by) <= set(agg_df.columns):
                grain = [name for name in by if name in agg_df.columns]
                df = join_group_metrics(df, agg_df, grain)
        return df.select(*by, *map(m.measure_column, measures))

    def _results(
        self, base_measures: Sequence[str], selection: _Selection
    ) -> Iterator[DataFrame]:
        """Compute the base measures, each grouped by the attributes that apply to it."""
        aggregations = defaultdict(dict)
        for name in base_measures:
            if measure := m.ADDITIVE_MEASURES.get(name):
                ignored_attribute = (
                    measure.overrides
                    if measure.overrides in selection.attributes
                    else None
                )
                aggregations[measure.table, ignored_attribute][name] = measure.value
        for (table, ignored_attribute), measure_exprs in aggregations.items():
            yield self._sum(
                table, measure_exprs, selection.without([ignored_attribute])
            )
        if time_measures := [name for name in base_measures if name in m.TIME_MEASURES]:
            yield self._over_time(time_measures, selection)

    def _sum(
        self, table: str, measure_exprs: Mapping[str, str], selection: _Selection
    ) -> DataFrame:
        """Sum a table's measures by the selection, joining parent tables only as needed.

        Rows are pre-aggregated by join key before each join, which reduces a skewed account or
        customer to a few subtotals. Only a grouping at account grain needs salting.
        Pre-aggregating by account and period would barely reduce the row count, so in that case
        transactions get all their account and customer attributes in a single join instead.
        """
        is_by_owner = set(selection.by) <= set(m.reachable_attributes(m.ACCOUNTS))
        is_transactions = table == m.TRANSACTIONS
        if is_transactions and selection.keep_empty_groups and is_by_owner:
            totals_df = self._sum(
                table, measure_exprs, replace(selection, keep_empty_groups=False)
            )
            return (
                union_all([totals_df, self._owner_groups(selection)])
                if selection.by
                else totals_df
            )

        measure_cols, group_cols = list(measure_exprs), []
        df = (
            self._transactions(measure_exprs, selection)
            if is_transactions
            else self.table(table)
        )
        df = df.withColumns(
            {name: F.expr(expr) for name, expr in measure_exprs.items()}
        )
        while True:
            table_selection = selection.restricted_to(m.ATTRIBUTES[table])
            group_cols += table_selection.by
            df = _apply_filters(df, measure_cols, table_selection)
            relationship = m.RELATIONSHIPS.get(table)
            if not relationship or selection.attributes.isdisjoint(
                m.reachable_attributes(relationship.parent)
            ):
                return _sum_by_keys(df, group_cols, measure_cols)
            if not set(group_cols).isdisjoint(m.CALENDAR_ATTRIBUTES):
                parent_selection = selection.restricted_to(
                    m.reachable_attributes(relationship.parent)
                )
                df = self._with_owners(
                    df.select(ID, relationship.column, *group_cols, *measure_cols),
                    parent_selection,
                )
                return _sum_by_keys(
                    _apply_filters(df, measure_cols, parent_selection),
                    [*group_cols, *parent_selection.by],
                    measure_cols,
                )
            table = relationship.parent
            df = _sum_by_keys(
                df.withColumn("_key", F.col(relationship.column)),
                ["_key", *group_cols],
                measure_cols,
            )
            parent_df = self.table(table).withColumn(
                "_key", F.col(m.UNIQUE_KEYS[table])
            )
            if set(group_cols).isdisjoint(m.PER_ACCOUNT_ATTRIBUTES):
                df = df.join(parent_df, "_key", "left")
            else:
                df = lookup_join(
                    stage(df, "subtotals"), parent_df, "_key", salt_on=group_cols
                )

    def _with_owners(
        self, transactions_df: DataFrame, selection: _Selection
    ) -> DataFrame:
        """Add the selected attributes of the origin account and its customer."""
        origin_key = m.RELATIONSHIPS[m.TRANSACTIONS].column
        owners_df = self.table(m.ACCOUNTS)
        if not selection.attributes.isdisjoint(m.ATTRIBUTES[m.CUSTOMERS]):
            customers_df = self.table(m.CUSTOMERS)
            customers_df = customers_df.withColumn(
                "_key", F.col(m.UNIQUE_KEYS[m.CUSTOMERS])
            )
            accounts_df = owners_df.withColumnRenamed(
                m.RELATIONSHIPS[m.ACCOUNTS].column, "_key"
            )
            owners_df = lookup_join(accounts_df, customers_df, "_key")
        account_key = F.col(m.UNIQUE_KEYS[m.ACCOUNTS]).alias(origin_key)
        owners_df = stage(
            owners_df.select(account_key, *sorted(selection.attributes)), "owners"
        )
        return lookup_join_all(
            transactions_df,
            origin_key,
            ID,
            [(owners_df, [])],
            skewed_like=self._unscored(),
        )

    def _transactions(
        self, measure_exprs: Mapping[str, str], selection: _Selection
    ) -> DataFrame:
        """Return the transactions, scored only if needed, with irrelevant months pruned."""
        referenced_sql = " ".join([*measure_exprs.values(), *selection.attributes])
        needs_scores = any(name in referenced_sql for name in m.SCORE_ATTRIBUTES)
        df = self.table(m.TRANSACTIONS) if needs_scores else self._unscored()
        if selection.attributes.isdisjoint(m.CALENDAR_ATTRIBUTES):
            return df
        if set(_MONTH_COLUMNS) <= set(df.columns) and not selection.keep_empty_groups:
            df = df.filter(_month_partition_filter(selection.filters))
        dated_df = df.withColumn("date_key", F.to_date("transaction_date"))
        return dated_df.withColumns(calendar_fields())

    def _owner_groups(self, selection: _Selection) -> DataFrame:
        """Return all possible transaction groups, derived from the account dimension.

        Transactions are scanned for orphans only if no account is already in the null group.
        """
        unfiltered = replace(selection, filters={})
        groups_df = stage(
            self._sum(m.ACCOUNTS, {"_rows": "1"}, unfiltered).drop("_rows"), "groups"
        )
        if not groups_df.filter(all_of(map(F.isnull, selection.by))).isEmpty():
            return groups_df
        origin_key = m.RELATIONSHIPS[m.TRANSACTIONS].column
        account_keys_df = self.table(m.ACCOUNTS).select(
            F.col(m.UNIQUE_KEYS[m.ACCOUNTS]).alias(origin_key)
        )
        orphans_df = (
            self._unscored()
            .select(origin_key)
            .distinct()
            .join(account_keys_df, origin_key, "left_anti")
        )
        return union_all([groups_df, orphans_df.limit(1)]).drop(origin_key)

    def _over_time(
        self, time_measures: Sequence[str], selection: _Selection
    ) -> DataFrame:
        """Compute time measures. Date filters limit the output periods, but not the lookback."""
        date_selection = selection.restricted_to(m.CALENDAR_ATTRIBUTES)
        non_date_selection = selection.restricted_to(
            m.reachable_attributes(m.TRANSACTIONS)
        )
        non_date_selection = non_date_selection.without(m.CALENDAR_ATTRIBUTES)
        daily_selection = replace(
            non_date_selection, by=[*non_date_selection.by, "date_key"]
        )
        daily_df = stage(
            self._sum(m.TRANSACTIONS, {"total_amount": "amount"}, daily_selection),
            "daily",
        )
        calendar_df = self.table(schemas.CALENDAR_TABLE)
        return period_amounts(
            daily_df,
            calendar_df,
            non_date_selection.by,
            date_selection.by,
            time_measures,
            date_selection.condition,
            selection.fill_periods,
        )

    def _groups(self, selection: _Selection) -> DataFrame:
        """Return the output groups when every measure has a coarser grain than the grouping."""

        def get_distinct_groups(table: str) -> DataFrame:
            return self._sum(table, {"_rows": "1"}, selection).drop("_rows")

        for table in m.ATTRIBUTES:
            if set(selection.by) <= set(m.reachable_attributes(table)):
                return get_distinct_groups(table)
        # No table has both loan status and transaction attributes, so pair each transaction
        # group with the few loan statuses that share its account and customer attributes.
        shared_cols = selection.restricted_to(m.reachable_attributes(m.ACCOUNTS)).by
        loan_groups = get_distinct_groups(m.LOANS).groupBy(*shared_cols)
        statuses_df = loan_groups.agg(F.collect_set("statut_pret").alias("_all"))
        joined_df = join_group_metrics(
            get_distinct_groups(m.TRANSACTIONS), statuses_df, shared_cols
        )
        return joined_df.withColumn("statut_pret", F.explode_outer("_all")).drop("_all")


def _validate_names(measures: Sequence[str], selection: _Selection) -> None:
    attributes = [name for names in m.ATTRIBUTES.values() for name in names]
    if not measures or set(measures) - set(m.MEASURES):
        raise ValueError(
            f"Choose measures from {sorted(m.MEASURES)}, not {list(measures)}"
        )
    if unknown := sorted(selection.attributes - set(attributes)):
        raise ValueError(
            f"Unknown attributes {unknown}; choose from {sorted(attributes)}"
        )
