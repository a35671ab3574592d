"""Run the bank's batch jobs, reports and transaction stream."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.bank import StoredBankTables
from ledgerlens.catalogue import QUERIES, describe_queries
from ledgerlens.functions.dates import split_date_format
from ledgerlens.jobs import control_totals, refresh, strict_load
from ledgerlens.jobs.live_bank import LiveWarehouse
from ledgerlens.naming import kpi_with_source_names
from ledgerlens.plans.dashboard.measures import MEASURES
from ledgerlens.plans.dashboard.model import Between, DashboardModel
from ledgerlens.plans.reporting import kpis, views
from ledgerlens.session import build_session
from ledgerlens.settings import DEFAULT_RULES, DateSettings, ScoringRules
from ledgerlens.sources import csv, parquet
from ledgerlens.sources.files import InputError
from ledgerlens.sources.stores import (
    JdbcConfig,
    MissingTableError,
    get_configured_store,
)
from ledgerlens.sources.warehouse import Warehouse
from ledgerlens.streaming import alerts, frozen, totals
from ledgerlens.streaming.feed import TransactionFeed

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], None]

_PREVIEW_ROWS = 50


def _get_date_settings(options: Options) -> DateSettings:
    return DateSettings(options.day_first, options.date_format)


def _clean(warehouse: Warehouse, options: Options) -> None:
    """Clean the raw CSV files, store and export the tables, and export the quality report."""
    raw_batch = refresh.open_delivery(
        warehouse.spark,
        options.raw_dir,
        options.cut_off,
        not options.single_line,
        _get_date_settings(options),
    )
    refresh.clean_and_load(raw_batch, warehouse)


def _score(warehouse: Warehouse, options: Options) -> None:
    """Score the stored transactions."""
    refresh.score(warehouse, options.rules)


def _run_publish(warehouse: Warehouse, options: Options) -> None:
    """Export the six views and the date dimension for the dashboard."""
    refresh.publish(warehouse, store_views=JdbcConfig.from_environment() is not None)


def _run_refresh(warehouse: Warehouse, options: Options) -> None:
    """Clean, score and publish, then show the control totals of all exports."""
    for run_stage in (_clean, _score, _run_publish):
        run_stage(warehouse, options)
    _show_preview(
        control_totals.export_totals(warehouse, refresh.EXPORTED).drop("header")
    )


def _run_apply(warehouse: Warehouse, options: Options) -> None:
    """Apply an incremental batch to the warehouse in the 'live' directory."""
    live_dir = f"{warehouse.folder}/live"
    live = LiveWarehouse(
        warehouse.spark,
        live_dir,
        options.cut_off,
        options.rules,
        _get_date_settings(options),
    )
    live.apply(options.raw_dir, multi_line=not options.single_line)
    if options.with_exports:
        live.export(warehouse)


def _run_star(warehouse: Warehouse, options: Options) -> None:
    """Load the typed star schema and its constraint audit into the 'star' directory."""
    star_warehouse = Warehouse(
        warehouse.spark, f"{warehouse.folder}/star", None, options.source_names
    )
    strict_load.load_star_schema(StoredBankTables(warehouse), star_warehouse)


def _run_kpis(warehouse: Warehouse, options: Options) -> None:
    """Compute one KPI, or all fifteen as one report."""
    compute = kpis.KPIS[options.kpi].compute if options.kpi else kpis.kpi_report
    result_df = compute(StoredBankTables(warehouse))
    _export_or_show(
        kpi_with_source_names(result_df) if options.source_names else result_df,
        warehouse,
        options,
    )


def _run_measures(warehouse: Warehouse, options: Options) -> None:
    """Evaluate dashboard measures with the given grouping and filters."""
    model = DashboardModel.of(StoredBankTables(warehouse))
    _export_or_show(
        model.evaluate(options.measures, options.by, dict(options.where)),
        warehouse,
        options,
    )


def _run_sql(warehouse: Warehouse, options: Options) -> None:
    """Run Spark SQL on the stored tables, the date dimension and the six views."""
    views.register_all(StoredBankTables(warehouse), options.source_names)
    _export_or_show(warehouse.spark.sql(options.statement), warehouse, options)


def _run_query(warehouse: Warehouse, options: Options) -> None:
    """Run a predefined query on the stored tables or on raw Parquet tables."""
    result_df = QUERIES[options.query](
        warehouse.spark, options.data_dir or warehouse.folder
    )
    _export_or_show(result_df, warehouse, options)


def _run_stream(warehouse: Warehouse, options: Options) -> None:
    """Stream incoming raw transactions and update alerts and totals in the 'feed' directory."""
    spark = warehouse.spark
    bank = StoredBankTables(warehouse)
    feed_dir = f"{warehouse.folder}/feed"
    baselines = frozen.get_or_create_baselines(
        Warehouse(spark, feed_dir), lambda: bank.history, options.rules
    )
    live_tables = [
        alerts.FraudAlerts(bank.origins, baselines, options.rules),
        alerts.BurstAlerts(options.rules),
        totals.BranchDailyTotals(),
        totals.AccountBaselines(),
        totals.QualityCounters(),
    ]
    accounts_df = bank.table("accounts")
    feed = TransactionFeed(
        spark,
        feed_dir,
        options.cut_off,
        accounts_df,
        live_tables,
        _get_date_settings(options),
    )
    stream_df = parquet.stream_raw_transactions(
        spark, options.arrivals, options.max_files
    )
    if options.every:
        feed.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        feed.catch_up(stream_df)


def _show_preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=False)


def _export_or_show(df: DataFrame, warehouse: Warehouse, options: Options) -> None:
    if options.export:
        csv.write_csv(df, warehouse.export_path(f"reports/{options.export}"))
    else:
        _show_preview(df)


def _validate_report_name(text: str) -> str:
    if not text.isidentifier():
        raise argparse.ArgumentTypeError("use letters, digits and underscores only")
    return text


def _load_rules_file(path: str) -> ScoringRules:
    try:
        return ScoringRules.from_json(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _validate_date_format(text: str) -> str:
    try:
        split_date_format(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _parse_filter(text: str) -> tuple[str, Between | list[str]]:
    attribute, values = text.split("=", 1)
    return attribute, (
        Between(*values.split("..")) if ".." in values else values.split("|")
    )


# Keyword arguments for ``add_argument``, keyed by CLI argument name and shared by all commands.
_ARGUMENTS: Mapping[str, Mapping[str, Any]] = {
    "--output-dir": {"required": True, "help": "the folder of tables and exports"},
    "--raw-dir": {"required": True, "help": "the folder with the eleven CSV files"},
    "--single-line": {
        "action": "store_true",
        "help": "no value holds a line break, which saves two passes over a large file",
    },
    "--day-first": {"action": "store_true", "help": "read 03/04/2021 as 3 April"},
    "--date-format": {
        "type": _validate_date_format,
        "action": "append",
        "default": [],
        "help": "a further way that dates are written, such as 'd MMM yyyy'",
    },
    "--with-exports": {
        "action": "store_true",
        "help": "also write all CSV exports afresh",
    },
    "--cut-off": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "times after this day's start lie in the future (default: today)",
    },
    "--rules": {
        "type": _load_rules_file,
        "default": DEFAULT_RULES,
        "help": "scoring settings as JSON",
    },
    "--source-names": {
        "action": "store_true",
        "help": "name columns as the source systems do: AccountID and not account_id",
    },
    "--export": {
        "type": _validate_report_name,
        "help": "write the whole result as CSV under this name",
    },
    "kpi": {
        "nargs": "?",
        "choices": kpis.KPIS,
        "metavar": "kpi",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "a statement in Spark SQL"},
    "measures": {
        "nargs": "+",
        "choices": MEASURES,
        "metavar": "measure",
        "help": "%(choices)s",
    },
    "--by": {"nargs": "+", "default": [], "help": "the attributes to group by"},
    "--where": {
        "type": _parse_filter,
        "action": "append",
        "default": [],
        "help": "a filter such as 'pays=A|B' or 'year=2022..2023'",
    },
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of the queries below",
    },
    "--data-dir": {"help": "a folder of raw Parquet tables, which some queries need"},
    "--arrivals": {"required": True, "help": "the folder that Parquet files arrive in"},
    "--every": {"help": "keep running, with an interval such as '1 minute'"},
    "--max-files": {"type": int, "help": "the most files per micro-batch"},
}

_DATE_ARGUMENTS = ["--cut-off", "--day-first", "--date-format"]
_INGEST_ARGUMENTS = ["--raw-dir", "--single-line", *_DATE_ARGUMENTS, "--source-names"]

_COMMANDS: Mapping[str, tuple[Command, Sequence[str]]] = {
    "refresh": (_run_refresh, [*_INGEST_ARGUMENTS, "--rules"]),
    "clean": (_clean, _INGEST_ARGUMENTS),
    "score": (_score, ["--rules", "--source-names"]),
    "publish": (_run_publish, ["--source-names"]),
    "apply": (_run_apply, [*_INGEST_ARGUMENTS, "--rules", "--with-exports"]),
    "star": (_run_star, ["--source-names"]),
    "kpis": (_run_kpis, ["kpi", "--source-names", "--export"]),
    "sql": (_run_sql, ["statement", "--source-names", "--export"]),
    "measures": (_run_measures, ["measures", "--by", "--where", "--export"]),
    "query": (_run_query, ["query", "--data-dir", "--export"]),
    "stream": (
        _run_stream,
        ["--arrivals", "--every", "--max-files", *_DATE_ARGUMENTS, "--rules"],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=describe_queries() if name == "query" else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler, source_names=False)
        for argument in ["--output-dir", *arguments]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Tables are written to a database if one is configured in the environment."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerlens").setLevel(logging.INFO)
    spark = spark or build_session()
    store = get_configured_store(spark)
    try:
        options.run(
            Warehouse(spark, options.output_dir, store, options.source_names), options
        )
    except (InputError, MissingTableError) as error:
        raise SystemExit(f"ledgerlens: {error}") from error
