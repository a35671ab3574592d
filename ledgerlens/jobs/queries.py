"""Entry points that run jobs on a directory of raw Parquet tables and return the written data.

If ``output_dir`` is not set, output goes to the shared checkpoint directory and is kept for the
lifetime of the application.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.bank import load_raw_export
from ledgerlens.functions.columns import null_to_false
from ledgerlens.functions.dates import start_of_day
from ledgerlens.jobs import redating, strict_load
from ledgerlens.operators.staging import scratch_path, scratch_scope
from ledgerlens.plans.dashboard.measures import HEADLINE_MEASURES
from ledgerlens.plans.dashboard.model import DashboardModel
from ledgerlens.plans.reporting import kpis, views
from ledgerlens.settings import DEFAULT_RULES, DateSettings, ScoringRules, start_of_year
from ledgerlens.sources.parquet import FALLBACK_TABLE, read_input
from ledgerlens.sources.stores import CatalogStore, JdbcConfig, DatabaseStore
from ledgerlens.sources.warehouse import Warehouse

# Example ad hoc query: suspected fraud amounts by quarter and country. Pre-aggregating by origin
# account avoids join skew from hot keys.
SUSPICIOUS_AMOUNT_BY_QUARTER_AND_COUNTRY = """
WITH per_payer AS (
    SELECT d.year, d.quarter, t.account_origin_id, count(*) AS suspects, sum(t.amount) AS amount
    FROM vw_fact_transactions AS t
    JOIN dim_date AS d ON d.date_key = CAST(t.transaction_date AS DATE)
    WHERE t.is_suspected_fraud = 1
    GROUP BY d.year, d.quarter, t.account_origin_id
)
SELECT p.year, p.quarter, c.pays,
       sum(p.suspects) AS suspect_count,
       count(DISTINCT c.customer_id) AS customer_count,
       CAST(sum(p.amount) AS DECIMAL(28, 2)) AS suspect_amount
FROM per_payer AS p
JOIN accounts AS a ON a.account_id = p.account_origin_id
JOIN vw_dim_customer_360 AS c ON c.customer_id = a.customer_id
GROUP BY p.year, p.quarter, c.pays
"""

# Date formats used by the fallback channel: 25/04/2023, 20230425, 25 Apr 2023, April 25, 2023.
FALLBACK_DATES = DateSettings(True, ("yyyyMMdd", "d MMM yyyy", "MMMM d, yyyy"))


def _get_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir or scratch_path(spark, "warehouse"))


def clean_with_date_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: DateSettings = FALLBACK_DATES,
) -> DataFrame:
    """Clean and write both channels with custom date settings and return the changed dates."""
    channels = {FALLBACK_TABLE: read_input(spark, data_dir, FALLBACK_TABLE)}
    bank = load_raw_export(spark, data_dir, dates=dates)
    return redating.store_and_compare(bank, channels, _get_warehouse(spark, output_dir))


def load_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the twelve typed star schema tables and their audit; return ``fact_transaction``."""
    warehouse = _get_warehouse(spark, output_dir)
    with scratch_scope(spark):
        star_tables = strict_load.load_star_schema(
            load_raw_export(spark, data_dir), warehouse
        )
    return star_tables["fact_transaction"]


def quarantine_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw transactions that would fail a strict load and return the reject reasons."""
    bank = load_raw_export(spark, data_dir)
    warehouse = _get_warehouse(spark, output_dir)
    quarantine_df = strict_load.quarantine_transactions(bank, warehouse)
    return quarantine_df.select(schemas.SOURCE_SEQ, "transaction_id", "reasons")


def database_table_round_trip(
    spark: SparkSession, data_dir: str, table: str = "typed_transactions"
) -> DataFrame:
    """Overwrite a table with the typed transactions and read it back in full.

    Uses the database configured in the environment, falling back to the session catalog.
    """
    schema = schemas.TYPED_SCHEMAS["transactions"]
    transactions_df = (
        load_raw_export(spark, data_dir).table("transactions").select(*schema)
    )
    if jdbc_config := JdbcConfig.from_environment():
        store = DatabaseStore(spark, jdbc_config)
    else:
        store = CatalogStore(spark, scratch_path(spark, "catalog"))
    store.write_table(table, transactions_df)
    return store.read_table(table, schema)
