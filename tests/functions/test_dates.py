"""Tests for the date functions, run in a time zone with DST. The malformed dates are synthetic."""

from datetime import date, datetime

from ledgerlens.functions import dates
from ledgerlens.schemas import TIMESTAMP


def test_parse_timestamp_parses_supported_formats(apply):
    cases = {
        "2023-04-25 13:05:09.000001": datetime(2023, 4, 25, 13, 5, 9, 1),
        "2023-04-25T13:05:09.5": datetime(2023, 4, 25, 13, 5, 9, 500000),
        " 2023/4/5 7:05 ": datetime(2023, 4, 5, 7, 5),
        "03/04/2021": datetime(2021, 3, 4),
        "25/04/2021": datetime(2021, 4, 25),
        "04-25-2021": datetime(2021, 4, 25),
        "29.02.2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    assert apply(dates.parse_timestamp, cases) == list(cases.values())


def test_parse_timestamp_returns_null_for_invalid_input(apply):
    invalid_dates = [
        None,
        "",
        "pending",
        "31/02/2021",
        "2021-25-04",
        "2023-02-29",
        "1/2/23",
        "2023",
        "now",
    ]
    invalid_times = [
        "24:00",
        "10:60",
        "10:00:60",
        "10",
        "10:5",
        "10:00:00.1234567",
        "10:00:00Z",
        "10:00\n",
    ]
    values = invalid_dates + [f"2023-04-25 {time}" for time in invalid_times]
    assert apply(dates.parse_timestamp, values) == [None] * len(values)


def test_parse_timestamp_accepts_only_years_1678_to_2261(apply):
    for pattern in ("{:04}-06-15", "6/15/{:04}"):
        parsed = apply(
            dates.parse_timestamp, [pattern.format(year) for year in range(3000)]
        )
        assert [ts.year for ts in parsed if ts] == list(range(1678, 2262))


def test_parse_timestamp_supports_day_first_and_extra_formats(apply):
    def parse(col):
        return dates.parse_timestamp(col, day_first=True, extra_formats=["d MMM yyyy"])

    assert apply(parse, ["03/04/2021", "04/25/2021", "7 Jun 2020", "junk"]) == [
        datetime(2021, 4, 3),
        datetime(2021, 4, 25),
        datetime(2020, 6, 7),
        None,
    ]


def test_future_dates_are_strictly_after_cutoff_midnight(apply):
    cutoff = date(2024, 7, 1)
    timestamps = [datetime(2024, 7, 1), datetime(2024, 7, 1, 0, 0, 0, 1), None]
    flags = apply(
        lambda col: dates.flag_future_dates(col, cutoff), timestamps, TIMESTAMP
    )
    cleaned = apply(
        lambda col: dates.null_future_dates(col, cutoff), timestamps, TIMESTAMP
    )
    assert flags == [False, True, False]
    assert cleaned == [timestamps[0], None, None]


def test_flag_night_covers_hours_22_to_6(apply):
    times_of_day = [(21, 59, 59), (22, 0, 0), (0, 0, 0), (5, 59, 59), (6, 0, 0)]
    timestamps = [datetime(2023, 1, 2, *time) for time in times_of_day] + [None]
    assert apply(dates.flag_night, timestamps, TIMESTAMP) == [
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_flag_weekend_covers_saturday_and_sunday(apply):
    friday_to_monday = [datetime(2024, 6, day) for day in (7, 8, 9, 10)] + [None]
    flags = apply(dates.flag_weekend, friday_to_monday, TIMESTAMP)
    assert flags == [False, True, True, False, False]


def test_minutes_between_ignores_daylight_saving(apply):
    start = dates.start_of_day(date(2023, 3, 12))
    end_times = [datetime(2023, 3, 12, 4, 0, 0, 600)]
    assert apply(
        lambda col: dates.minutes_between(start, col), end_times, TIMESTAMP
    ) == [240.00001]
