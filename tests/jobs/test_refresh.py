"""End-to-end tests for the batch pipeline, from CSV files to exports, via the library and CLI."""

import csv
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerlens import cli, schemas
from ledgerlens.bank import StoredBankTables, load_raw_export
from ledgerlens.jobs import strict_load
from ledgerlens.sources.csv import read_export_header
from ledgerlens.sources.parquet import get_input_path
from ledgerlens.sources.warehouse import Warehouse
from tests.builders import column
from tests.comparison import assert_same_rows

_TRANSACTIONS = (
    "TransactionID,AccountOriginID,AccountDestinationID,TransactionTypeID,Amount,TransactionDate,"
    "BranchID,Description,is_future_date,is_self_transfer,origin_orphan,destination_orphan,"
    "TransactionYear,TransactionMonth,TransactionHour,TransactionDOW,is_weekend,is_night"
)
SOURCE_HEADERS = {
    "account_statuses": "AccountStatusID,StatusName",
    "account_types": "AccountTypeID,TypeName",
    "customer_types": "CustomerTypeID,TypeName",
    "loan_statuses": "LoanStatusID,StatusName",
    "transaction_types": "TransactionTypeID,TypeName",
    "addresses": "AddressID,Street,City,Country",
    "branches": "BranchID,BranchName,AddressID",
    "customers": "CustomerID,FirstName,LastName,DateOfBirth,AddressID,CustomerTypeID",
    "accounts": "AccountID,CustomerID,AccountTypeID,AccountStatusID,Balance,OpeningDate,"
    "is_orphan_customer",
    "loans": "LoanID,AccountID,LoanStatusID,PrincipalAmount,InterestRate,StartDate,"
    "EstimatedEndDate,is_orphan_account",
    "transactions": _TRANSACTIONS,
    "data_quality_report": "table,issue,count",
    "transactions_flagged": f"{_TRANSACTIONS},rule_R1_amount_outlier,rule_R2_night_high_amount,"
    "rule_R3_self_transfer,rule_R4_burst,origin_balance,rule_R5_drains_balance,origin_status_id,"
    "rule_R6_inactive_account,fraud_risk_score,is_suspected_fraud",
    "vw_fact_transactions": "TransactionID,TransactionDate,AnneeMois,Amount,TypeTransaction,Agence,"
    "AccountOriginID,AccountDestinationID,is_weekend,is_night,is_self_transfer,fraud_risk_score,"
    "is_suspected_fraud",
    "vw_dim_customer_360": "CustomerID,NomComplet,DateOfBirth,TypeClient,Ville,Pays,NbComptes,"
    "BalanceTotale",
    "vw_dim_account": "AccountID,CustomerID,TypeCompte,StatutCompte,Balance,OpeningDate",
    "vw_fact_loans": "LoanID,AccountID,CustomerID,StatutPret,PrincipalAmount,InterestRate,"
    "StartDate,EstimatedEndDate",
    "vw_kpi_monthly_summary": "AnneeMois,NbTransactions,MontantTotal,MontantMoyen,NbSuspectes,"
    "TauxFraudePct",
    "vw_fraud_summary": "Agence,NbTransactions,NbSuspectes,ScoreRisqueMoyen,MontantSuspectTotal",
    "dim_date": "DateKey,Year,Month,MonthName,Day,DayOfWeek,DayName,Quarter,IsWeekend,AnneeMois",
}


@pytest.fixture(scope="module")
def raw_dir(awkward_export, tmp_path_factory) -> str:
    """Write source-style CSVs: source row order, no sequence column, headers like ``LoanID``."""
    csv_dir = tmp_path_factory.mktemp("delivery")
    for table, schema in schemas.INPUT_SCHEMAS.items():
        rows = pq.read_table(get_input_path(awkward_export, table)).to_pylist()
        rows.sort(key=lambda row: row.get(schemas.SOURCE_SEQ, 0))
        columns = [name for name in reversed(schema) if name != schemas.SOURCE_SEQ]
        header = [
            name.title().replace("_Id", "ID").replace("_", "") for name in columns
        ]
        with open(csv_dir / f"{table}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [header, *([row[name] for name in columns] for row in rows)]
            )
    return str(csv_dir)


def test_every_raw_row_is_accepted_or_quarantined(spark, awkward_export, tmp_path):
    bank = load_raw_export(spark, awkward_export)
    warehouse = Warehouse(spark, str(tmp_path))
    quarantined_df = strict_load.quarantine_transactions(bank, warehouse)
    accepted_df = warehouse.read_table(
        strict_load.ACCEPTED_TABLE, schemas.INGESTED_TRANSACTIONS_SCHEMA
    )
    raw_df = bank.raw("transactions")
    stored_df = quarantined_df.select("source_seq").union(
        accepted_df.select("source_seq")
    )
    assert_same_rows(stored_df.collect(), raw_df.select("source_seq").collect())
    assert quarantined_df.drop("reasons").exceptAll(raw_df).isEmpty()


def test_cli_runs_stages_individually(spark, raw_dir, tmp_path):
    def run_cli(*args: str) -> None:
        cli.main([*args, "--output-dir", str(tmp_path)], spark)

    with pytest.raises(SystemExit, match="transactions is absent"):
        run_cli("score")
    with pytest.raises(SystemExit, match="account_statuses.csv is absent"):
        run_cli("refresh", "--raw-dir", str(tmp_path))

    date_args = [
        "--cut-off",
        "2030-01-01",
        "--day-first",
        "--date-format",
        "d MMM yyyy",
    ]
    run_cli("clean", "--raw-dir", raw_dir, *date_args)
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"weights": {"self_transfer": 100}}))
    run_cli("score", "--rules", str(rules_path))
    run_cli("publish", "--source-names")
    header = read_export_header(spark, f"{tmp_path}/exports/vw_dim_account")
    assert header == "AccountID,CustomerID,TypeCompte,StatutCompte,Balance,OpeningDate"
    scored_df = StoredBankTables(Warehouse(spark, str(tmp_path))).scored_table()
    assert scored_df.filter(
        "is_future_date or (is_self_transfer and fraud_risk_score < 100)"
    ).isEmpty()
    assert scored_df.filter("transaction_date = '2023-03-04'").isEmpty()
    assert not scored_df.filter("transaction_date = '2023-04-03'").isEmpty()
    assert len(list((tmp_path / "exports").iterdir())) == 20
