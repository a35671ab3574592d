"""The dashboard's tables, relationships and measure definitions.

Every measure is additive or derived from additive measures. Data can therefore be pre-aggregated
before any join and rolled up afterwards.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.numbers import safe_divide, null_to_zero
from ledgerlens.schemas import CALENDAR_SCHEMA, CALENDAR_TABLE, COUNT, MONEY_TOTAL

CUSTOMERS = "vw_dim_customer_360"
ACCOUNTS = "vw_dim_account"
LOANS = "vw_fact_loans"
TRANSACTIONS = "vw_fact_transactions"

# The dimension tables, and the key that must be unique in each.
UNIQUE_KEYS = {
    CUSTOMERS: "customer_id",
    ACCOUNTS: "account_id",
    CALENDAR_TABLE: "date_key",
}


class Relationship(NamedTuple):
    """A many-to-one relationship to ``parent`` through the foreign key ``column``."""

    column: str
    parent: str


RELATIONSHIPS: Mapping[str, Relationship] = {
    ACCOUNTS: Relationship("customer_id", CUSTOMERS),
    LOANS: Relationship("account_id", ACCOUNTS),
    TRANSACTIONS: Relationship("account_origin_id", ACCOUNTS),
}

CALENDAR_ATTRIBUTES = tuple(name for name in CALENDAR_SCHEMA if name != "is_weekend")

# Calendar attributes that are constant within a month, and so derivable from a month partition.
MONTH_ATTRIBUTES = ("year", "month", "month_name", "quarter", "annee_mois")

# Transaction columns that are only available after fraud scoring.
SCORE_ATTRIBUTES = ("fraud_risk_score", "is_suspected_fraud")

# Attributes to group and filter by. Transactions derive calendar attributes from their date.
ATTRIBUTES: Mapping[str, tuple[str, ...]] = {
    CUSTOMERS: (
        "customer_id",
        "nom_complet",
        "date_of_birth",
        "type_client",
        "ville",
        "pays",
    ),
    ACCOUNTS: ("account_id", "type_compte", "statut_compte", "opening_date"),
    LOANS: ("statut_pret",),
    TRANSACTIONS: (
        "type_transaction",
        "agence",
        "is_weekend",
        "is_night",
        "is_self_transfer",
        *SCORE_ATTRIBUTES,
        *CALENDAR_ATTRIBUTES,
    ),
}

# High-cardinality attributes that can have a distinct value for each of a customer's accounts.
PER_ACCOUNT_ATTRIBUTES = ("account_id", "opening_date")


def reachable_attributes(table: str) -> tuple[str, ...]:
    """Return the attributes that can filter a table: its own and those of its ancestors."""
    inherited = (
        reachable_attributes(RELATIONSHIPS[table].parent)
        if table in RELATIONSHIPS
        else ()
    )
    return ATTRIBUTES[table] + inherited


class AdditiveMeasure(NamedTuple):
    """The sum of an expression over a table's rows.

    Attributes:
        overrides: An attribute that the expression already filters on. Groupings and filters on
            that attribute do not apply to this measure.
    """

    table: str
    value: str
    kind: str
    overrides: str | None = None


ADDITIVE_MEASURES: Mapping[str, AdditiveMeasure] = {
    "customer_count": AdditiveMeasure(CUSTOMERS, "1", COUNT),
    "account_count": AdditiveMeasure(ACCOUNTS, "1", COUNT),
    "total_balance": AdditiveMeasure(ACCOUNTS, "balance", MONEY_TOTAL),
    "active_account_count": AdditiveMeasure(
        ACCOUNTS, "int(statut_compte ilike 'Active')", COUNT, "statut_compte"
    ),
    "transaction_count": AdditiveMeasure(TRANSACTIONS, "1", COUNT),
    "total_amount": AdditiveMeasure(TRANSACTIONS, "amount", MONEY_TOTAL),
    "amount_count": AdditiveMeasure(TRANSACTIONS, "int(amount is not null)", COUNT),
    "total_risk_score": AdditiveMeasure(TRANSACTIONS, "fraud_risk_score", COUNT),
    "suspect_count": AdditiveMeasure(
        TRANSACTIONS, "is_suspected_fraud", COUNT, "is_suspected_fraud"
    ),
    "suspect_amount": AdditiveMeasure(
        TRANSACTIONS,
        "if(is_suspected_fraud = 1, amount, null)",
        MONEY_TOTAL,
        "is_suspected_fraud",
    ),
    "loan_count": AdditiveMeasure(LOANS, "1", COUNT),
    "loan_principal": AdditiveMeasure(LOANS, "principal_amount", MONEY_TOTAL),
    "overdue_principal": AdditiveMeasure(
        LOANS,
        "if(statut_pret ilike 'Overdue', principal_amount, null)",
        MONEY_TOTAL,
        "statut_pret",
    ),
    "total_interest_rate": AdditiveMeasure(LOANS, "interest_rate", "decimal(28,6)"),
    "interest_rate_count": AdditiveMeasure(
        LOANS, "int(interest_rate is not null)", COUNT
    ),
}

# Each ratio's numerator and denominator. Ratios are unrounded fractions.
RATIOS: Mapping[str, tuple[str, str]] = {
    "balance_per_customer": ("total_balance", "customer_count"),
    "active_account_share": ("active_account_count", "account_count"),
    "average_amount": ("total_amount", "amount_count"),
    "fraud_rate": ("suspect_count", "transaction_count"),
    "average_risk_score": ("total_risk_score", "transaction_count"),
    "npl_ratio": ("overdue_principal", "loan_principal"),
    "average_interest_rate": ("total_interest_rate", "interest_rate_count"),
}

# The total amount over a prior or year-to-date period, relative to the selected dates.
TIME_MEASURES = ("previous_month_amount", "last_year_amount", "amount_ytd")

# Each growth rate's current and prior-period measure. A null current value counts as 0.
GROWTH_RATES: Mapping[str, tuple[str, str]] = {
    "amount_mom_growth": ("total_amount", "previous_month_amount"),
}

MEASURES = (*ADDITIVE_MEASURES, *RATIOS, *TIME_MEASURES, *GROWTH_RATES)

HEADLINE_MEASURES = (
    "customer_count",
    "account_count",
    "total_balance",
    "balance_per_customer",
    "active_account_share",
    "transaction_count",
    "total_amount",
    "average_amount",
    "suspect_count",
    "fraud_rate",
    "suspect_amount",
    "average_risk_score",
    "loan_principal",
    "overdue_principal",
    "npl_ratio",
    "average_interest_rate",
)


def resolve_base_measures(measures: Iterable[str]) -> list[str]:
    """Return the additive and time measures that the given measures depend on."""
    derived = {**RATIOS, **GROWTH_RATES}
    return list(
        dict.fromkeys(base for name in measures for base in derived.get(name, [name]))
    )


def measure_column(name: str) -> Column:
    """Build a measure's expression from its base measure columns. Counts over no rows are 0."""
    if name in RATIOS:
        value = safe_divide(*map(measure_column, RATIOS[name]))
    elif name in GROWTH_RATES:
        current, previous = GROWTH_RATES[name]
        value = safe_divide(null_to_zero(current) - F.col(previous), previous)
    else:
        data_type = (
            ADDITIVE_MEASURES[name].kind if name in ADDITIVE_MEASURES else MONEY_TOTAL
        )
        value = (null_to_zero(name) if data_type == COUNT else F.col(name)).cast(
            data_type
        )
    return value.alias(name)
