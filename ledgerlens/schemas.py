"""Explicit schemas for every table that is read, stored or exported.

Each schema is an ordered mapping of column names to Spark SQL types. Schemas are never inferred
from the data, so unexpected input values cannot change a table's types.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ColumnTypes = Mapping[str, str]

KEY = "bigint"
COUNT = "bigint"
INT = "int"
TEXT = "string"
FLAG = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
RATE = "decimal(9,6)"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Sequence number of a raw row in the source files. "First" always means the lowest value.
SOURCE_SEQ = "source_seq"


def to_ddl(schema: ColumnTypes) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    casts = (f"cast(`{name}` as {dtype}) as `{name}`" for name, dtype in schema.items())
    return df.selectExpr(*casts)


def create_empty_df(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    nulls = (f"cast(null as {dtype}) as {name}" for name, dtype in schema.items())
    return spark.range(0).filter("false").selectExpr(*nulls)


def select_fields(schema: ColumnTypes, *names: str) -> ColumnTypes:
    """Return a schema containing only the named fields, in the order given."""
    return {name: schema[name] for name in names}


def get_primary_key(schema: ColumnTypes) -> str:
    """Return the primary key, which is the first column other than ``source_seq``."""
    return next(name for name in schema if name != SOURCE_SEQ)


LOOKUP_SCHEMAS: Mapping[str, ColumnTypes] = {
    "account_statuses": {"account_status_id": KEY, "status_name": TEXT},
    "account_types": {"account_type_id": KEY, "type_name": TEXT},
    "customer_types": {"customer_type_id": KEY, "type_name": TEXT},
    "loan_statuses": {"loan_status_id": KEY, "status_name": TEXT},
    "transaction_types": {"transaction_type_id": KEY, "type_name": TEXT},
}

# The six source tables after their strings have been parsed into dates and numbers.
TYPED_SCHEMAS: Mapping[str, ColumnTypes] = {
    "addresses": {"address_id": KEY, "street": TEXT, "city": TEXT, "country": TEXT},
    "branches": {"branch_id": KEY, "branch_name": TEXT, "address_id": KEY},
    "customers": {
        "customer_id": KEY,
        "first_name": TEXT,
        "last_name": TEXT,
        "date_of_birth": TIMESTAMP,
        "address_id": KEY,
        "customer_type_id": KEY,
    },
    "accounts": {
        "account_id": KEY,
        "customer_id": KEY,
        "account_type_id": KEY,
        "account_status_id": KEY,
        "balance": MONEY,
        "opening_date": TIMESTAMP,
    },
    "loans": {
        "loan_id": KEY,
        "account_id": KEY,
        "loan_status_id": KEY,
        "principal_amount": MONEY,
        "interest_rate": RATE,
        "start_date": TIMESTAMP,
        "estimated_end_date": TIMESTAMP,
    },
    "transactions": {
        "transaction_id": KEY,
        "account_origin_id": KEY,
        "account_destination_id": KEY,
        "transaction_type_id": KEY,
        "amount": MONEY,
        "transaction_date": TIMESTAMP,
        "branch_id": KEY,
        "description": TEXT,
    },
}

# The same six tables in raw form: every column except the IDs is a string.
RAW_SCHEMAS: Mapping[str, ColumnTypes] = {
    table: {SOURCE_SEQ: KEY}
    | {col: KEY if dtype == KEY else TEXT for col, dtype in schema.items()}
    for table, schema in TYPED_SCHEMAS.items()
}

INPUT_SCHEMAS: Mapping[str, ColumnTypes] = {**LOOKUP_SCHEMAS, **RAW_SCHEMAS}

# Typed transactions that retain their source sequence so that later duplicates can be resolved.
INGESTED_TRANSACTIONS_SCHEMA: ColumnTypes = {
    SOURCE_SEQ: KEY,
    **TYPED_SCHEMAS["transactions"],
}

CLEAN_SCHEMAS: Mapping[str, ColumnTypes] = {
    **LOOKUP_SCHEMAS,
    **TYPED_SCHEMAS,
    "accounts": {**TYPED_SCHEMAS["accounts"], "is_orphan_customer": FLAG},
    "loans": {**TYPED_SCHEMAS["loans"], "is_orphan_account": FLAG},
    "transactions": {
        **TYPED_SCHEMAS["transactions"],
        "is_future_date": FLAG,
        "is_self_transfer": FLAG,
        "origin_orphan": FLAG,
        "destination_orphan": FLAG,
        "transaction_year": INT,
        "transaction_month": INT,
        "transaction_hour": INT,
        "transaction_dow": INT,
        "is_weekend": FLAG,
        "is_night": FLAG,
    },
}

# Columns that fraud scoring adds to a transaction.
SCORE_COLUMNS: ColumnTypes = {
    "rule_r1_amount_outlier": FLAG,
    "rule_r2_night_high_amount": FLAG,
    "rule_r3_self_transfer": FLAG,
    "rule_r4_burst": FLAG,
    "origin_balance": MONEY,
    "rule_r5_drains_balance": FLAG,
    "origin_status_id": KEY,
    "rule_r6_inactive_account": FLAG,
    "fraud_risk_score": INT,
    "is_suspected_fraud": INT,
}

SCORED_TABLE = "transactions_flagged"
SCORED_SCHEMA: ColumnTypes = {**CLEAN_SCHEMAS["transactions"], **SCORE_COLUMNS}

# Single-row table holding the settings used to compute the stored scores, as JSON.
RULES_TABLE = "scoring_rules"
RULES_SCHEMA: ColumnTypes = {"settings": TEXT}

QUALITY_REPORT_TABLE = "data_quality_report"
QUALITY_REPORT_SCHEMA: ColumnTypes = {
    "table_name": TEXT,
    "issue": TEXT,
    "issue_count": COUNT,
}

CALENDAR_TABLE = "dim_date"
CALENDAR_SCHEMA: ColumnTypes = {
    "date_key": DATE,
    "year": INT,
    "month": INT,
    "month_name": TEXT,
    "day": INT,
    "day_of_week": INT,
    "day_name": TEXT,
    "quarter": INT,
    "is_weekend": FLAG,
    "annee_mois": TEXT,
}

VIEW_SCHEMAS: Mapping[str, ColumnTypes] = {
    "vw_fact_transactions": {
        "transaction_id": KEY,
        "transaction_date": TIMESTAMP,
        "annee_mois": TEXT,
        "amount": MONEY,
        "type_transaction": TEXT,
        "agence": TEXT,
        "account_origin_id": KEY,
        "account_destination_id": KEY,
        "is_weekend": FLAG,
        "is_night": FLAG,
        "is_self_transfer": FLAG,
        "fraud_risk_score": INT,
        "is_suspected_fraud": INT,
    },
    "vw_dim_customer_360": {
        "customer_id": KEY,
        "nom_complet": TEXT,
        "date_of_birth": TIMESTAMP,
        "type_client": TEXT,
        "ville": TEXT,
        "pays": TEXT,
        "nb_comptes": COUNT,
        "balance_totale": MONEY_TOTAL,
    },
    "vw_dim_account": {
        "account_id": KEY,
        "customer_id": KEY,
        "type_compte": TEXT,
        "statut_compte": TEXT,
        "balance": MONEY,
        "opening_date": TIMESTAMP,
    },
    "vw_fact_loans": {
        "loan_id": KEY,
        "account_id": KEY,
        "customer_id": KEY,
        "statut_pret": TEXT,
        "principal_amount": MONEY,
        "interest_rate": RATE,
        "start_date": TIMESTAMP,
        "estimated_end_date": TIMESTAMP,
    },
    "vw_kpi_monthly_summary": {
        "annee_mois": TEXT,
        "nb_transactions": COUNT,
        "montant_total": MONEY_TOTAL,
        "montant_moyen": MONEY,
        "nb_suspectes": COUNT,
        "taux_fraude_pct": "decimal(9,3)",
    },
    "vw_fraud_summary": {
        "agence": TEXT,
        "nb_transactions": COUNT,
        "nb_suspectes": COUNT,
        "score_risque_moyen": "decimal(9,2)",
        "montant_suspect_total": MONEY_TOTAL,
    },
}

STAR_SCHEMAS: Mapping[str, ColumnTypes] = {
    "dim_customer_type": LOOKUP_SCHEMAS["customer_types"],
    "dim_account_type": LOOKUP_SCHEMAS["account_types"],
    "dim_account_status": LOOKUP_SCHEMAS["account_statuses"],
    "dim_loan_status": LOOKUP_SCHEMAS["loan_statuses"],
    "dim_transaction_type": LOOKUP_SCHEMAS["transaction_types"],
    "dim_address": CLEAN_SCHEMAS["addresses"],
    "dim_branch": CLEAN_SCHEMAS["branches"],
    "dim_customer": {**CLEAN_SCHEMAS["customers"], "date_of_birth": DATE},
    "dim_date": {
        name: dtype for name, dtype in CALENDAR_SCHEMA.items() if name != "annee_mois"
    },
    "fact_account": {**CLEAN_SCHEMAS["accounts"], "opening_date": DATE},
    "fact_loan": {
        **CLEAN_SCHEMAS["loans"],
        "start_date": DATE,
        "estimated_end_date": DATE,
    },
    "fact_transaction": select_fields(
        SCORED_SCHEMA,
        *TYPED_SCHEMAS["transactions"],
        "is_future_date",
        "is_self_transfer",
        "is_weekend",
        "is_night",
        "fraud_risk_score",
        "is_suspected_fraud",
    ),
}

# Columns used for control totals. No table has more than one of them.
MONEY_COLUMNS = (
    "balance",
    "principal_amount",
    "amount",
    "balance_totale",
    "montant_total",
    "montant_suspect_total",
)


def get_money_column(schema: ColumnTypes) -> str | None:
    """Return the monetary column used for control totals, if the schema has one."""
    return next((name for name in MONEY_COLUMNS if name in schema), None)
