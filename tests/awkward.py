"""A synthetic export of edge cases: ties, boundary values, hot keys, chains and malformed text."""

import random
from datetime import datetime, timedelta

NUM_ACCOUNTS = 40
HOT_ACCOUNT_ID = 0

_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " NA ",
    "None",
    " None\t",
    "NONE",
    "nan",
    "d'ARN-el 3rd",
    "ÉCOLE  été",
    "жанна  ПЕТРОВА",
    'a,"b"\\\nc',
    "家賃 🎁",
    "x" * 230,
    "y" + " " * 230 + "z",
]
_CITIES = ["Lorne"] * 14 + ["Lörne", "Lorn", "Lornes", "Lrone", "lorne ", "Borne", None]
_AMOUNTS = [
    None,
    "N/A",
    "",
    "12.50 CR",
    "9" * 20,
    "0",
    "-0.004",
    "-25",
    "1,234.505",
    " 1 200 ",
    "+9e1",
    ".5",
]
_DATES = [
    None,
    "NULL",
    "pending",
    "30/02/2023",
    "9999-12-31",
    "03/04/2023",
    "25.04.2023 7:05",
    "2024-07-01",
    "2024-07-01 00:00:00.000001",
    "2024-01-01",
    "2025/2/3T22:00:00",
    " 2022-12-31 ",
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
]
_EXTRA_FORMAT_DATES = [
    "20230425",
    " 20230312T2:30 ",
    "20230230",
    "99991231",
    "2023425",
    "25 aPR 2023 23:59:59.5",
    "5 May 2024",
    "31 Apr 2023",
    "25 April 2023",
    "APRIL 5, 2023 24:00",
    "July 2, 2024 7:05",
    "Apr 25, 2023",
    "march 1, 1677",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate raw rows for every table, deterministically for a given seed."""
    rng = random.Random(seed)

    def make_foreign_key(num_keys: int) -> int | None:
        return rng.choices([rng.randrange(num_keys), None, -5, 2**40], [30, 1, 1, 1])[0]

    def make_amount() -> str | None:
        if rng.random() < 0.1:
            return rng.choice(_AMOUNTS)
        return rng.choice(["10", "10", "90", f"{rng.lognormvariate(3, 2):.2f}"])

    def make_timestamp() -> str | None:
        if rng.random() < 0.1:
            return rng.choice(_DATES)
        offset = timedelta(
            hours=6 * rng.randrange(24), minutes=rng.choice([0, 0, 0, 30, 60])
        )
        return str(
            datetime(2023, 12, 28, 4)
            + offset
            + timedelta(microseconds=rng.random() < 0.1)
        )

    def make_transaction() -> dict:
        origin = (
            HOT_ACCOUNT_ID if rng.random() < 0.35 else make_foreign_key(NUM_ACCOUNTS)
        )
        return {
            "account_origin_id": origin,
            "account_destination_id": rng.choice(
                [origin, HOT_ACCOUNT_ID] + [make_foreign_key(NUM_ACCOUNTS)] * 8
            ),
            "transaction_type_id": make_foreign_key(3),
            "amount": make_amount(),
            "transaction_date": (
                "2023-12-30 23:00:00" if rng.random() < 0.1 else make_timestamp()
            ),
            "branch_id": make_foreign_key(5),
            "description": rng.choice(_TEXTS),
        }

    def make_account() -> dict:
        return {
            "customer_id": make_foreign_key(20),
            "account_type_id": make_foreign_key(3),
            "account_status_id": make_foreign_key(6),
            "balance": rng.choice(["100", "5000", make_amount()]),
            "opening_date": make_timestamp(),
        }

    def make_loan() -> dict:
        return {
            "account_id": make_foreign_key(NUM_ACCOUNTS),
            "loan_status_id": make_foreign_key(5),
            "principal_amount": make_amount(),
            "interest_rate": rng.choice(
                [None, "6.25%", "6.25e-02", "1000", f"{rng.random():.7f}"]
            ),
            "start_date": make_timestamp(),
            "estimated_end_date": make_timestamp(),
        }

    def make_customer() -> dict:
        return {
            "first_name": rng.choice(_TEXTS),
            "last_name": rng.choice(_TEXTS),
            "date_of_birth": rng.choice(
                _DATES + ["1678-01-01", "1677-12-31", "1/2/1931"]
            ),
            "address_id": make_foreign_key(12),
            "customer_type_id": make_foreign_key(3),
        }

    def make_address() -> dict:
        country = rng.choice(["Ardia", "ARDIA", None])
        return {
            "street": rng.choice(_TEXTS),
            "city": rng.choice(_CITIES),
            "country": country,
        }

    def make_raw_rows(key: str, count: int, make_record) -> list[dict]:
        """Generate ``count`` records plus about 10% duplicates (some modified), in random source order."""
        rows = [{key: row_id, **make_record()} for row_id in range(count)]
        for row in rng.choices(rows, k=max(3, count // 10)):
            rows.append({**row, **rng.choice([{}, make_record()])})
        source_seqs = rng.sample(range(10 * len(rows)), len(rows))
        return [{**row, "source_seq": seq} for row, seq in zip(rows, source_seqs)]

    def make_lookup_rows(key: str, column: str, values: list[str | None]) -> list[dict]:
        return [{key: row_id, column: value} for row_id, value in enumerate(values)]

    branch_names = ["Head  Office", "Online Desk", "Online Desk", None, "Pier"]
    account_statuses = [
        "Active",
        "ACTIVE",
        "Active",
        "Dormant (inactive)",
        "CLOSED",
        "Active, watched",
    ]
    loan_statuses = [
        "Performing",
        "overdue",
        "Long Overdue",
        "In default",
        "Delinquent",
    ]
    return {
        "transactions": make_raw_rows("transaction_id", 1200, make_transaction),
        "accounts": make_raw_rows("account_id", NUM_ACCOUNTS, make_account),
        "loans": make_raw_rows("loan_id", 80, make_loan),
        "customers": make_raw_rows("customer_id", 30, make_customer),
        "addresses": make_raw_rows("address_id", 90, make_address),
        "branches": make_lookup_rows("branch_id", "branch_name", branch_names)
        + [
            {"branch_id": 4, "branch_name": "Old Pier"},
            {"branch_id": 0, "address_id": 999},
        ],
        "account_statuses": make_lookup_rows(
            "account_status_id", "status_name", account_statuses
        ),
        "loan_statuses": make_lookup_rows(
            "loan_status_id", "status_name", loan_statuses
        ),
        "account_types": make_lookup_rows(
            "account_type_id", "type_name", ["Wage", "Wage", "T" * 60]
        ),
        "customer_types": make_lookup_rows(
            "customer_type_id", "type_name", ["Person", "person", "None"]
        ),
        "transaction_types": make_lookup_rows(
            "transaction_type_id", "type_name", ["Wire", "Cash", "Wire"]
        ),
        "fallback_transactions": make_raw_rows(
            "transaction_id",
            200,
            lambda: {"transaction_date": rng.choice(_EXTRA_FORMAT_DATES + _DATES)},
        ),
    }
