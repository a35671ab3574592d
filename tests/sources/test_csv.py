"""CSV read and write tests using synthetic edge-case files."""

import csv as standard_csv
import gzip
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.sizing import HOT_GROUP_SETTING
from ledgerlens.sources import csv
from ledgerlens.sources.files import InputError
from tests.builders import column
from tests.comparison import assert_same_rows

SCHEMA = {
    "source_seq": "bigint",
    "note": "string",
    "account_id": "bigint",
    "tail": "string",
}

_RNG = random.Random(8)
TEXTS = [
    *[
        " padded ",
        '"',
        '""',
        "\\",
        'a\\"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "#x",
        "家賃 🎁",
    ],
    *[" NA", "none", "x" * 100_000],
    *(
        "".join(_RNG.choices("a ,\"\\\n\r\té#'", k=_RNG.randrange(1, 7)))
        for _ in range(2000)
    ),
]


def write_file(path, header, rows, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        standard_csv.writer(file, lineterminator=line_end).writerows([header, *rows])


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session with size thresholds low enough to split small test files."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    session.conf.set(HOT_GROUP_SETTING, "300")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_preserves_multiline_values(splitting, tmp_path, line_end):
    texts = [*TEXTS, f'many "lines"{line_end}' * 5000]
    rows = [(text, account_id, text) for account_id, text in enumerate(texts)]
    write_file(tmp_path / "t.csv", list(SCHEMA)[1:], rows, line_end)
    df = csv.read_csv(splitting, str(tmp_path), SCHEMA)
    assert [tuple(row[1:]) for row in sorted(df.collect())] == rows


def test_parallel_single_line_read_generates_source_seq_in_file_order(
    splitting, tmp_path
):
    for name, ids in {"a.csv": range(20_000), "b.csv": range(20_000, 20_010)}.items():
        write_file(
            tmp_path / name,
            list(SCHEMA)[1:],
            [('a,"b"', account_id, "") for account_id in ids],
        )
    df = csv.read_csv(splitting, str(tmp_path), SCHEMA, multi_line=False)
    assert df.select(F.spark_partition_id()).distinct().count() > 10
    expected = [('a,"b"', account_id, None) for account_id in range(20_010)]
    assert [row[1:] for row in sorted(df.collect())] == expected


@pytest.mark.parametrize(
    "record", ["2,1,234.50,7,z", '2,a,7,"open', '2,"open,7,z', "2,a"]
)
@pytest.mark.parametrize(
    "session, multi_line", [("spark", True), ("splitting", True), ("spark", False)]
)
def test_malformed_record_raises_error_with_file_name(
    request, tmp_path, record, session, multi_line
):
    valid_lines = "1,a,7,z\n" * 3000
    (tmp_path / "loans.csv").write_text(
        f"{','.join(SCHEMA)}\n{valid_lines}{record}\n{valid_lines}"
    )
    with pytest.raises(
        Exception, match="loans.csv has (an unclosed quote|a record with)"
    ):
        csv.read_csv(
            request.getfixturevalue(session), str(tmp_path), SCHEMA, multi_line
        ).count()


def test_malformed_input_table_raises_input_error(spark, tmp_path):
    (tmp_path / "account_types.csv").write_text(
        "AccountTypeID,TypeName\n1,Wage,surplus\n"
    )
    with pytest.raises(InputError, match="account_types.csv has a record with"):
        csv.read_input_tables(spark, str(tmp_path), ["account_types"])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_preserves_all_characters(spark, tmp_path, line_end):
    rows = [(seq, text, 2**63 - 1 - seq, text) for seq, text in enumerate(TEXTS)]
    write_file(tmp_path / "t.csv", SCHEMA, rows, line_end)
    assert_same_rows(
        csv.read_csv(spark, str(tmp_path / "t.csv"), SCHEMA).collect(), rows
    )


def test_null_markers_are_parsed_as_null(spark, tmp_path):
    markers = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]
    write_file(
        tmp_path / "t.csv", SCHEMA, [(1, marker, marker, marker) for marker in markers]
    )
    assert set(csv.read_csv(spark, str(tmp_path), SCHEMA).collect()) == {
        (1, None, None, None)
    }


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_file(tmp_path / "a [1].csv", SCHEMA, [(1, "a", 10, "z")])
    header = ["\N{BYTE ORDER MARK}Tail", "AccountID", "Extra", "Note", "SourceSeq"]
    write_file(tmp_path / "b%20.csv", header, [("y", "11.0", "?", "b", 2)])
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b"note,tail,account_id,source_seq\nc,x,12,3")
    )
    (tmp_path / "empty.csv").touch()
    expected = [(1, "a", 10, "z"), (2, "b", 11, "y"), (3, "c", 12, "x")]
    assert_same_rows(csv.read_csv(spark, str(tmp_path), SCHEMA).collect(), expected)


def test_missing_source_seq_is_generated_in_file_order(spark, tmp_path):
    ids_by_file = {
        "day 1.csv": range(5),
        "day 2.csv": range(5, 4000),
        "day 3 é.csv": range(4000, 4100),
    }
    for name, ids in ids_by_file.items():
        write_file(
            tmp_path / name,
            list(SCHEMA)[1:],
            [("", account_id, "") for account_id in ids],
        )
    df = csv.read_csv(spark, str(tmp_path), SCHEMA)
    assert column(df, "account_id", "source_seq") == list(range(4100))
    assert df.select("source_seq").distinct().count() == 4100


def test_input_error_reports_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(InputError, match="loans.csv is absent"):
        csv.read_input(spark, str(tmp_path), "loans")
    write_file(tmp_path / "branches" / "good.csv", schemas.RAW_SCHEMAS["branches"], [])
    write_file(tmp_path / "branches" / "short.csv", ["source_seq", "branch_id"], [])
    with pytest.raises(
        InputError, match="short.csv lacks the columns branch_name, address_id"
    ):
        csv.read_input(spark, str(tmp_path), "branches")


def test_non_integer_id_raises_error(spark, tmp_path):
    write_file(tmp_path / "t.csv", SCHEMA, [(1, "a", "12.5", "z")])
    with pytest.raises(Exception, match="account_id holds no whole number: 12.5"):
        csv.read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_export_round_trip_preserves_values(spark_at_scale, make_frame, tmp_path):
    schema = {
        "note": "string",
        "at": schemas.TIMESTAMP,
        "day": "date",
        "amount": schemas.MONEY,
    }
    timestamps = [datetime(2023, 3, 12, 2, 30, 0, 1), datetime(1678, 1, 1), None]
    rows = [
        (text, timestamps[index % 3], date(1678, 1, 1), Decimal("-9999999999999999.99"))
        for index, text in enumerate([*TEXTS, "NA", None])
    ]
    path = str(tmp_path / "export")
    csv.write_csv(make_frame(spark_at_scale, rows, schemas.to_ddl(schema)), path)
    assert_same_rows(csv.read_export(spark_at_scale, path, schema).collect(), rows)
    assert csv.read_export_header(spark_at_scale, path) == "note,at,day,amount"


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    for _ in range(2):
        csv.write_csv(spark.range(3), str(tmp_path))
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("mine")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="notes.txt"):
            csv.write_csv(spark.range(3), str(target))
    assert unrelated_file.read_text() == "mine"
