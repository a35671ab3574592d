"""Date and timestamp functions. All values are timezone-naive and ignore the session time zone."""

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ColumnOrName, as_column, null_to_false
from ledgerlens.schemas import TIMESTAMP

# Matches years 1678 to 2261. Anything outside this range is a sentinel such as 9999-12-31.
_YEAR = r"(2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01])"
_DAY_OR_MONTH = r"(\d\d?)"
_TIME_OF_DAY = r"(?:[ T](\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?))?"

_STANDARD_TIMESTAMP_PATTERN = r"^20\d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{6}|)\z"
_YEAR_FIRST_PATTERN = (
    rf"^ *{_YEAR}[-/.]{_DAY_OR_MONTH}[-/.]{_DAY_OR_MONTH}{_TIME_OF_DAY} *\z"
)
_YEAR_LAST_PATTERN = (
    rf"^ *{_DAY_OR_MONTH}[-/.]{_DAY_OR_MONTH}[-/.]{_YEAR}{_TIME_OF_DAY} *\z"
)

_MONTHS = "january february march april may june july august september october november december".split()

# Regex for each date format field.
_FORMAT_FIELDS = {
    "yyyy": _YEAR,
    "MMMM": f"((?i:{'|'.join(_MONTHS)}))",
    "MMM": f"((?i:{'|'.join(month[:3] for month in _MONTHS)}))",
    "MM": r"(\d\d)",
    "M": _DAY_OR_MONTH,
    "dd": r"(\d\d)",
    "d": _DAY_OR_MONTH,
}

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6
_SATURDAY = 5


class DateCandidates(NamedTuple):
    """A date string parsed in three field orders; each is null if it yields no valid date."""

    year_first: Column
    month_first: Column
    day_first: Column


def parse_date_candidates(text: ColumnOrName) -> DateCandidates:
    """Parse three numbers separated by ``-``, ``/`` or ``.``, and an optional time of day."""
    text = as_column(text)

    def parse(pattern: str, iso_replacement: str) -> Column:
        iso_text = F.when(
            text.rlike(pattern), F.regexp_replace(text, pattern, iso_replacement)
        )
        return iso_text.try_cast(TIMESTAMP)

    return DateCandidates(
        year_first=parse(_YEAR_FIRST_PATTERN, "$1-$2-$3 $4"),
        month_first=parse(_YEAR_LAST_PATTERN, "$3-$1-$2 $4"),
        day_first=parse(_YEAR_LAST_PATTERN, "$3-$2-$1 $4"),
    )


def split_date_format(date_format: str) -> list[str]:
    """Split a date format into its fields and the literals between them.

    Raises:
        ValueError: If the format does not have exactly one year, one month and one day field.
    """
    parts = re.split(f"({'|'.join(_FORMAT_FIELDS)})", date_format)
    if sorted(field[0] for field in parts[1::2]) != sorted("yMd"):
        raise ValueError(
            f"{date_format!r} needs one each of yyyy, M to MMMM, and d or dd"
        )
    return parts


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date in a format such as ``yyyyMMdd``, ``d MMM yyyy`` or ``MMMM d, yyyy``.

    Returns null for invalid input. Month names are English and case-insensitive. As with all
    date formats, an optional time of day may follow.
    """
    parts = split_date_format(date_format)
    date_pattern = "".join(
        _FORMAT_FIELDS.get(part) or re.escape(part) for part in parts
    )
    pattern = rf"^ *{date_pattern}{_TIME_OF_DAY} *\z"
    group_index = {field[0]: index for index, field in enumerate(parts[1::2], start=1)}
    year, month, day = (
        F.regexp_extract(text, pattern, group_index[letter]) for letter in "yMd"
    )
    if "MMM" in date_format:
        month_abbrs = F.lit([name[:3] for name in _MONTHS])
        month = F.array_position(month_abbrs, F.lower(F.substring(month, 1, 3))).cast(
            "string"
        )
    iso_date = F.concat_ws("-", year, month, day)
    iso_text = F.concat_ws(" ", iso_date, F.regexp_extract(text, pattern, 4))
    return F.when(text.rlike(pattern), iso_text).try_cast(TIMESTAMP)


def parse_timestamp(
    text: ColumnOrName, day_first: bool = False, extra_formats: Sequence[str] = ()
) -> Column:
    """Parse timestamps, detecting the format per value; unparseable values become null.

    ``03/04/2021`` is 4 March, or 3 April with ``day_first``; ``25/04/2021`` is 25 April either
    way. ``extra_formats`` are tried last; see ``parse_date_with_format``.
    """
    text = as_column(text)
    candidates = parse_date_candidates(text)
    year_last = [candidates.month_first, candidates.day_first]
    fallback = F.coalesce(
        candidates.year_first,
        *(reversed(year_last) if day_first else year_last),
        *(parse_date_with_format(text, date_format) for date_format in extra_formats),
    )
    # Fast path: most values use the standard format, which is cheap to match and casts directly.
    return F.when(
        text.rlike(_STANDARD_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP)
    ).otherwise(fallback)


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for 00:00 on ``day``."""
    return F.lit(day.isoformat()).cast(TIMESTAMP)


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes that can be added to a timestamp."""
    return F.expr(f"interval {count:d} minutes")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from ``start`` to ``end``, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 60


def interval_since_epoch(time: ColumnOrName) -> Column:
    """Return the interval since the Unix epoch, which can be negated to sort descending."""
    return as_column(time) - start_of_day(date(1970, 1, 1))


def period_number(time: ColumnOrName, period_minutes: int) -> Column:
    """Return the index of the timestamp's fixed-width time bucket, counted from the Unix epoch."""
    epoch_day = F.unix_date(F.to_date(time)).cast("bigint")
    return F.floor(
        ((epoch_day * 24 + F.hour(time)) * 60 + F.minute(time)) / period_minutes
    )


def flag_future_dates(time: ColumnOrName, cutoff_date: date) -> Column:
    """Return true for timestamps strictly after 00:00 on ``cutoff_date``; false for null."""
    return null_to_false(as_column(time) > start_of_day(cutoff_date))


def null_future_dates(time: ColumnOrName, cutoff_date: date) -> Column:
    """Set timestamps after the cutoff to null, for columns where future dates are invalid."""
    time = as_column(time)
    return F.when(time <= start_of_day(cutoff_date), time)


def flag_weekend(time: ColumnOrName) -> Column:
    """Return true on Saturday and Sunday; false for null."""
    return null_to_false(F.weekday(time) >= _SATURDAY)


def flag_night(
    time: ColumnOrName, start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR
) -> Column:
    """Return true from hour ``start`` (inclusive) to hour ``end`` (exclusive); false for null."""
    return null_to_false(F.pmod(F.hour(time) - start, 24) < (end - start) % 24)


def time_parts(time: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Extract year, month, hour and day of week (Monday is 0) as a dict for ``withColumns``."""
    return {
        f"{prefix}_year": F.year(time),
        f"{prefix}_month": F.month(time),
        f"{prefix}_hour": F.hour(time),
        f"{prefix}_dow": F.weekday(time),
    }


def month_start(time: ColumnOrName) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than the month label."""
    return F.trunc(F.to_date(time), "month")


def month_label(time: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``."""
    return F.date_format(F.to_date(time), "yyyy-MM")
