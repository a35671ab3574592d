"""Validate raw transactions to identify those that a strict load would reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.bank import RawBankTables
from ledgerlens.fields import ID
from ledgerlens.functions.columns import concat_matching_labels
from ledgerlens.functions.text import is_missing, normalize_text
from ledgerlens.operators.joins import flag_orphans, lookup_join
from ledgerlens.operators.profiling import find_duplicate_keys
from ledgerlens.plans.cleaning.tables import clean_value
from ledgerlens.plans.quality.constraints import MAX_LENGTHS, PARENT_TABLES
from ledgerlens.schemas import SOURCE_SEQ

_UNKNOWN_ID_REASONS = {
    "unknown_origin": "account_origin_id",
    "unknown_destination": "account_destination_id",
    "unknown_type": "transaction_type_id",
    "unknown_branch": "branch_id",
}


def find_rejected_transactions(bank: RawBankTables) -> DataFrame:
    """Return the ``source_seq`` and all rejection ``reasons`` for each invalid raw transaction.

    Missing values, negative amounts and future dates do not cause a rejection, because the
    strict schema allows them.
    """
    raw = bank.raw("transactions")
    # Validate string columns first so that only ids and flags go through the joins.
    flagged = raw.select(
        SOURCE_SEQ,
        ID,
        *_UNKNOWN_ID_REASONS.values(),
        _is_unparseable("amount").alias("bad_amount"),
        _is_unparseable("transaction_date").alias("bad_date"),
        _is_too_long("description").alias("long_description"),
    )
    flagged = lookup_join(flagged, find_duplicate_keys(raw, ID), ID)
    for reason, column in _UNKNOWN_ID_REASONS.items():
        parent = PARENT_TABLES[column]
        parent_key = schemas.get_primary_key(schemas.INPUT_SCHEMAS[parent])
        flagged = flag_orphans(
            flagged, bank.raw(parent), parent_key, {reason: column}, raw
        )

    reasons = {
        "repeated_id": F.col(SOURCE_SEQ) > F.col("kept_source_seq"),
        "bad_amount": F.col("bad_amount"),
        "bad_date": F.col("bad_date"),
        **{
            reason: F.col(reason) & F.isnotnull(key)
            for reason, key in _UNKNOWN_ID_REASONS.items()
        },
        "long_description": F.col("long_description"),
    }
    with_reasons = flagged.select(
        SOURCE_SEQ, concat_matching_labels(reasons, ",").alias("reasons")
    )
    return with_reasons.filter("reasons != ''")


def _is_unparseable(column: str) -> Column:
    return clean_value(
        column, schemas.TYPED_SCHEMAS["transactions"][column]
    ).isNull() & ~is_missing(column)


def _is_too_long(column: str) -> Column:
    """Check whether the normalized value exceeds the column's maximum length.

    Normalization never lengthens a string, so it only runs on the few raw values over the limit.
    """
    max_length = MAX_LENGTHS[column]
    return (F.length(column) > max_length) & (
        F.length(normalize_text(column)) > max_length
    )
