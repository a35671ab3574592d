"""String normalization: missing-value markers, whitespace and letter case."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName, as_column, null_to_false

# Null markers used by the source systems. Matching is case- and whitespace-sensitive.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Placeholder shown in reports for a missing name or location.
UNKNOWN_LABEL = "Inconnu"

_WHITESPACE_PATTERN = r"(?U)\s+"
_BLANK_TEXT_PATTERN = r"(?U)^\s*+(?:nan|None)?\s*+\z"
_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASED_OR_UNCASED_RUN_PATTERN = f"[{_CASED_LETTERS}]++|[^{_CASED_LETTERS}]++"
_TITLE_CASE_PATTERN = (
    rf"^(?:\p{{Lu}}\p{{Ll}}*+(?![{_CASED_LETTERS}])|[^{_CASED_LETTERS}])*+\z"
)


def is_missing(text: ColumnOrName) -> Column:
    """Return true for null or an exact match of a missing-value marker."""
    text = as_column(text)
    return text.isNull() | text.isin(*MISSING_MARKERS)


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace missing-value markers with null and leave all other values unchanged."""
    text = as_column(text)
    return F.when(~is_missing(text), text)


def normalize_text(text: ColumnOrName) -> Column:
    """Collapse each run of Unicode whitespace into one space and trim the result.

    Returns null for missing values and strings that are empty, ``nan`` or ``None`` once trimmed.
    """
    text = as_column(text)
    has_content = ~(is_missing(text) | text.rlike(_BLANK_TEXT_PATTERN))
    return F.when(has_content, F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " ")))


def fill_unknown(text: ColumnOrName, label: str = UNKNOWN_LABEL) -> Column:
    """Replace null with a label, so that the rows form a visible group in reports."""
    return F.coalesce(text, F.lit(label))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters: ``d'ARN-el`` becomes ``D'Arn-El``.

    ``initcap`` only treats spaces as word boundaries, so it is applied to each run separately.
    That is slow, so it is skipped for values already in title case, which is the common case.
    """
    text = as_column(text)
    runs = F.regexp_extract_all(text, F.lit(_CASED_OR_UNCASED_RUN_PATTERN), 0)
    title_cased = F.array_join(F.transform(runs, F.initcap), "")
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(title_cased)


def standard_name(text: ColumnOrName) -> Column:
    """Standardize a name or location: normalize whitespace, fill nulls and apply title case."""
    return title_case(fill_unknown(normalize_text(text)))


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name, separated by a space."""
    return F.concat(first_name, F.lit(" "), last_name)


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return true if the text contains any of the keywords, ignoring case; false for null."""
    pattern = "|".join(re.escape(keyword) for keyword in keywords)
    return (
        null_to_false(as_column(text).rlike(f"(?iu){pattern}"))
        if pattern
        else F.lit(False)
    )
