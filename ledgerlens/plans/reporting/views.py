"""The six reporting views, which denormalize the clean and scored tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.bank import BankTables
from ledgerlens.functions.dates import month_label
from ledgerlens.functions.numbers import null_to_zero
from ledgerlens.functions.text import full_name
from ledgerlens.naming import with_source_names
from ledgerlens.operators.joins import lookup_join
from ledgerlens.plans.reporting import totals
from ledgerlens.plans.reporting.calendar import dim_date


def _select_lookup_names(
    bank: BankTables, lookup_table: str, name_alias: str
) -> DataFrame:
    """Return a lookup table's id and name columns, with the name aliased for reporting."""
    return bank.table(lookup_table).toDF(
        schemas.get_primary_key(schemas.LOOKUP_SCHEMAS[lookup_table]), name_alias
    )


def with_type_and_branch(df: DataFrame, bank: BankTables) -> DataFrame:
    """Join type and branch names to transactions, or to subtotals grouped by those two ids.

    Rows with an unknown type or branch are dropped, and a branch id with two names duplicates
    its rows.
    """
    types = _select_lookup_names(bank, "transaction_types", "type_transaction")
    branches = bank.table("branches").select(
        "branch_id", F.col("branch_name").alias("agence")
    )
    with_type = lookup_join(df, types, "transaction_type_id", "inner")
    return lookup_join(with_type, branches, "branch_id", "inner", skewed_like=df)


def fact_transactions(bank: BankTables) -> DataFrame:
    """Build the dashboard's main fact table: scored transactions with month, type and branch."""
    return enrich_transactions(bank.scores, bank).select(
        *schemas.VIEW_SCHEMAS["vw_fact_transactions"]
    )


def enrich_transactions(transactions: DataFrame, bank: BankTables) -> DataFrame:
    """Add month, type and branch to scored or unscored transactions, keeping all input columns."""
    enriched = with_type_and_branch(transactions, bank)
    return enriched.withColumn("annee_mois", month_label("transaction_date"))


def enrich_customers(bank: BankTables) -> DataFrame:
    """Return one row per customer with city, country, account count and total balance.

    Addresses are deduplicated by id, keeping the lowest country, then city, so that the join
    cannot duplicate customers or inflate balances.
    """
    customers = bank.table("customers")
    # Aggregating tells Spark the id is unique, so it can skip the join if no location is selected.
    locations = (
        bank.table("addresses")
        .groupBy("address_id")
        .agg(
            F.min("country").alias("pays"),
            F.min(F.struct("country", "city")).city.alias("ville"),
        )
    )
    account_totals = (
        bank.table("accounts")
        .groupBy("customer_id")
        .agg(F.count("*").alias("accounts"), F.sum("balance").alias("balance"))
    )
    with_totals = customers.join(account_totals, "customer_id", "left").withColumns(
        {
            "nb_comptes": null_to_zero("accounts"),
            "balance_totale": null_to_zero("balance"),
        }
    )
    return lookup_join(with_totals, locations, "address_id", skewed_like=customers)


def customer_360(bank: BankTables) -> DataFrame:
    """Return every customer with name, type, city, country, account count and total balance."""
    types = _select_lookup_names(bank, "customer_types", "type_client")
    with_type = lookup_join(
        enrich_customers(bank),
        types,
        "customer_type_id",
        skewed_like=bank.table("customers"),
    )
    with_full_name = with_type.withColumn("nom_complet", full_name())
    return with_full_name.select(*schemas.VIEW_SCHEMAS["vw_dim_customer_360"])


def dim_account(bank: BankTables) -> DataFrame:
    """Return accounts with their type and status names.

    Accounts with an unknown type or status are dropped; those with an unknown owner are kept.
    """
    accounts = bank.table("accounts")
    types = _select_lookup_names(bank, "account_types", "type_compte")
    statuses = _select_lookup_names(bank, "account_statuses", "statut_compte")
    with_type = lookup_join(accounts, types, "account_type_id", "inner")
    with_status = lookup_join(
        with_type, statuses, "account_status_id", "inner", skewed_like=accounts
    )
    return with_status.select(*schemas.VIEW_SCHEMAS["vw_dim_account"])


def fact_loans(bank: BankTables) -> DataFrame:
    """Return loans that have a known status and account, with the account's owner."""
    loans = bank.table("loans")
    owners = bank.table("accounts").select("account_id", "customer_id")
    with_status = lookup_join(
        loans,
        _select_lookup_names(bank, "loan_statuses", "statut_pret"),
        "loan_status_id",
        "inner",
    )
    with_owner = lookup_join(
        with_status, owners, "account_id", "inner", skewed_like=loans
    )
    return with_owner.select(*schemas.VIEW_SCHEMAS["vw_fact_loans"])


def monthly_summary(bank: BankTables) -> DataFrame:
    """Return transaction volume, amount and fraud rate per month, earliest first."""
    metrics = (
        "nb_transactions",
        "montant_total",
        "montant_moyen",
        "nb_suspectes",
        "taux_fraude_pct",
    )
    return totals.aggregate_by_month(bank.scores, "annee_mois", *metrics)


def fraud_summary(bank: BankTables) -> DataFrame:
    """Return suspected fraud count and amount, and mean risk score, per branch name."""
    metrics = (
        "nb_transactions",
        "nb_suspectes",
        "score_risque_moyen",
        "montant_suspect_total",
    )
    report = totals.aggregate_by_branch(bank.scores, bank.table("branches"), *metrics)
    return report.withColumnRenamed("branch_name", "agence")


VIEWS: Mapping[str, Callable[[BankTables], DataFrame]] = {
    "vw_fact_transactions": fact_transactions,
    "vw_dim_customer_360": customer_360,
    "vw_dim_account": dim_account,
    "vw_fact_loans": fact_loans,
    "vw_kpi_monthly_summary": monthly_summary,
    "vw_fraud_summary": fraud_summary,
}


def register_views(
    bank: BankTables, source_names: bool = False
) -> dict[str, DataFrame]:
    """Create or replace the six reporting views as temporary views for Spark SQL."""
    views = {name: build(bank) for name, build in VIEWS.items()}
    _register_temp_views(views, source_names)
    return views


def register_all(bank: BankTables, source_names: bool = False) -> None:
    """Register the clean tables, scored transactions, date dimension and views for Spark SQL.

    Args:
        source_names: Use the source systems' column names, such as ``AccountID``.
    """
    datasets = {
        **{name: bank.clean_table(name) for name in schemas.CLEAN_SCHEMAS},
        schemas.SCORED_TABLE: bank.scored_table(),
        schemas.CALENDAR_TABLE: dim_date(bank.table("transactions")),
        **{name: build(bank) for name, build in VIEWS.items()},
    }
    _register_temp_views(datasets, source_names)


def _register_temp_views(datasets: Mapping[str, DataFrame], source_names: bool) -> None:
    for name, df in datasets.items():
        (with_source_names(df, name) if source_names else df).createOrReplaceTempView(
            name
        )
