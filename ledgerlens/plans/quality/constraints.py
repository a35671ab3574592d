"""Audit the star schema's primary-key, not-null, foreign-key and length constraints.

Parquet does not enforce constraints, and failing on the first violation would hide the rest.
Rows are therefore loaded unchanged and the violations are counted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.numbers import money_sum
from ledgerlens.operators.joins import union_all
from ledgerlens.operators.profiling import count_duplicates, count_issues
from ledgerlens.plans.reporting.star import STAR_TABLE_NAMES

# Parent table referenced by each foreign key column.
PARENT_TABLES = {
    "address_id": "addresses",
    "branch_id": "branches",
    "customer_id": "customers",
    "customer_type_id": "customer_types",
    "account_id": "accounts",
    "account_origin_id": "accounts",
    "account_destination_id": "accounts",
    "account_type_id": "account_types",
    "account_status_id": "account_statuses",
    "loan_status_id": "loan_statuses",
    "transaction_type_id": "transaction_types",
}

NOT_NULL_COLUMNS = ("type_name", "status_name", "branch_name")

# Maximum length of each string column in the star schema, in code points.
MAX_LENGTHS = {
    "type_name": 50,
    "status_name": 50,
    "street": 150,
    "city": 100,
    "country": 100,
    "branch_name": 100,
    "first_name": 100,
    "last_name": 100,
    "description": 200,
}


def foreign_keys(table: str) -> list[str]:
    """Return the foreign key columns of a clean table."""
    schema = schemas.CLEAN_SCHEMAS[table]
    return [
        name
        for name in schema
        if name in PARENT_TABLES and name != schemas.get_primary_key(schema)
    ]


def orphan_references(load_clean_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return foreign key values missing from their parent table, with row counts and total amounts.

    Null counts as one orphaned key per column. Rows are aggregated by key before the anti join,
    so a hot key is looked up only once.
    """
    references = union_all(
        _aggregate_by_foreign_key(table, load_clean_table(table))
        for table in schemas.CLEAN_SCHEMAS
        if foreign_keys(table)
    )
    parent_keys = union_all(
        load_clean_table(parent).selectExpr(
            f"'{parent}' as parent",
            f"{schemas.get_primary_key(schemas.CLEAN_SCHEMAS[parent])} as missing_id",
        )
        for parent in dict.fromkeys(PARENT_TABLES.values())
    )
    orphans = references.join(
        parent_keys.distinct(), ["parent", "missing_id"], "left_anti"
    )
    return orphans.select(
        "table_name", "column_name", "missing_id", "row_count", "money_total"
    )


def _aggregate_by_foreign_key(table: str, df: DataFrame) -> DataFrame:
    """Compute the row count and total amount per foreign key column and value."""
    fk_columns = foreign_keys(table)
    money_expr = (
        schemas.get_money_column(schemas.CLEAN_SCHEMAS[table])
        or f"cast(null as {schemas.MONEY})"
    )
    exploded = df.selectExpr(
        f"{money_expr} as money", f"posexplode(array({', '.join(fk_columns)}))"
    )
    totals = exploded.groupBy("pos", F.col("col").alias("missing_id")).agg(
        F.count("*").alias("row_count"), money_sum("money").alias("money_total")
    )
    return totals.withColumns(
        {
            "table_name": F.lit(table),
            "column_name": F.get(F.lit(fk_columns), "pos"),
            "parent": F.get(
                F.lit([PARENT_TABLES[column] for column in fk_columns]), "pos"
            ),
        }
    )


def check_constraints(load_clean_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return the violation count per constraint, including zeros. Null foreign keys are allowed."""
    fk_violations = (
        orphan_references(load_clean_table)
        .filter("missing_id is not null")
        .withColumn("issue", F.expr("'foreign_key ' || column_name"))
        .withColumnRenamed("row_count", "issue_count")
    )
    table_violations = (
        _check_table_constraints(table, load_clean_table(table))
        for table in STAR_TABLE_NAMES
    )
    all_violations = union_all([*table_violations, fk_violations])
    counts = all_violations.groupBy("table_name", "issue").agg(
        F.sum("issue_count").alias("violations")
    )
    return counts.replace(dict(STAR_TABLE_NAMES), subset="table_name").selectExpr(
        "table_name",
        "split_part(issue, ' ', 1) as constraint_kind",
        "split_part(issue, ' ', 2) as column_name",
        "violations",
    )


def _check_table_constraints(table: str, df: DataFrame) -> DataFrame:
    """Check single-table constraints and initialize each foreign key's violation count to zero."""
    schema = schemas.CLEAN_SCHEMAS[table]
    primary_key = schemas.get_primary_key(schema)
    counts = {f"primary_key {primary_key}": count_duplicates([primary_key])}
    for column in schema:
        if column in NOT_NULL_COLUMNS:
            counts[f"not_null {column}"] = F.count_if(F.isnull(column))
        if column in MAX_LENGTHS:
            counts[f"max_length {column}"] = F.count_if(
                F.length(column) > MAX_LENGTHS[column]
            )
    counts.update({f"foreign_key {column}": F.lit(0) for column in foreign_keys(table)})
    return count_issues(df, counts).withColumn("table_name", F.lit(table))
