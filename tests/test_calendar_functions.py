"""Date, timestamp, time zone and calendar functions, checked against the Python standard library."""

from __future__ import annotations

import calendar
import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from tests.support import assert_rows_equal, evaluate, table
from vitrine.functions import dates, periods
from vitrine.operators.calendars import with_fiscal_period

DAY = dt.timedelta(days=1)
EPOCH = dt.datetime(1970, 1, 1)
DAYS = [
    start + n * DAY
    for start in (dt.date(1969, 12, 1), dt.date(2019, 12, 20))
    for n in range(400)
]
# Timestamps before the epoch and around daylight saving time transitions.
TIMES = [
    dt.datetime(1969, 12, 31, 23, 59, 59, 500_000),
    dt.datetime(2023, 10, 1, 2, 30),
    dt.datetime(2024, 3, 10, 9, 59),
    dt.datetime(2024, 3, 10, 10, 0),
    dt.datetime(2024, 11, 3, 9, 30),
]


def evaluate_on_dates(spark, days, *expressions):
    return evaluate(spark, "d DATE", [(day,) for day in days], *expressions)


def evaluate_on_timestamps(spark, timestamps, *expressions):
    return evaluate(
        spark, "t TIMESTAMP_NTZ", [(ts,) for ts in timestamps], *expressions
    )


def monday(day):
    return day - day.weekday() * DAY


def month_before(day):
    return (day.replace(day=1) - DAY).replace(day=1)


def first_of_next_month(day):
    return (day.replace(day=28) + 4 * DAY).replace(day=1)


def test_date_functions_match_python_reference(spark):
    cases = [
        (dates.day_name("d"), lambda day: day.strftime("%a")),
        (dates.day_name("d", short=False), lambda day: day.strftime("%A")),
        (dates.month_name("d"), lambda day: day.strftime("%b")),
        (dates.day_of_week("d"), dt.date.isoweekday),
        (dates.day_of_week("d", iso=False), lambda day: (day + DAY).isoweekday()),
        (dates.week_start("d"), lambda day: monday(day + DAY) - DAY),
        (dates.week_end("d"), lambda day: monday(day + DAY) + 5 * DAY),
        (dates.iso_week_start("d"), monday),
        (dates.iso_week_end("d"), lambda day: monday(day) + 6 * DAY),
        (dates.week_of_year("d"), lambda day: (day.timetuple().tm_yday + 6) // 7),
        (dates.iso_week_of_year("d"), lambda day: day.isocalendar().week),
        (dates.yesterday("d"), lambda day: day - DAY),
        (dates.tomorrow("d"), lambda day: day + DAY),
        (dates.last_week("d"), lambda day: monday(day) - 7 * DAY),
        (dates.next_week("d"), lambda day: monday(day) + 7 * DAY),
        (dates.weeks_ago(3, "d"), lambda day: monday(day) - 21 * DAY),
        (dates.last_month("d"), month_before),
        (
            dates.months_away(2, "d"),
            lambda day: first_of_next_month(first_of_next_month(day)),
        ),
        (
            dates.last_month_name("d", short=False),
            lambda day: month_before(day).strftime("%B"),
        ),
        (
            dates.next_month_name("d"),
            lambda day: first_of_next_month(day).strftime("%b"),
        ),
        (dates.last_month_number("d"), lambda day: month_before(day).month),
        (dates.next_month_number("d"), lambda day: first_of_next_month(day).month),
    ]
    expressions, reference_fns = zip(*cases)
    assert evaluate_on_dates(spark, DAYS, *expressions) == [
        tuple(fn(day) for fn in reference_fns) for day in DAYS
    ]


@pytest.mark.parametrize(
    ("source", "target"),
    [("UTC", "America/Los_Angeles"), ("Asia/Kolkata", "Europe/Berlin")],
)
def test_timezone_conversion(spark, source, target):
    expected = [
        ts.replace(tzinfo=ZoneInfo(source)).astimezone(ZoneInfo(target)) for ts in TIMES
    ]
    actual = evaluate_on_timestamps(
        spark, [*TIMES, None], periods.convert_timezone("t", target, source)
    )
    assert actual == [*(ts.replace(tzinfo=None) for ts in expected), None]


def test_now_and_today_use_requested_timezone(spark):
    ((now, today),) = evaluate_on_dates(
        spark, [None], periods.now("Asia/Tokyo"), dates.today("Asia/Tokyo")
    )
    assert abs(
        dt.datetime.now(ZoneInfo("Asia/Tokyo")).replace(tzinfo=None) - now
    ) < dt.timedelta(minutes=10)
    assert today == now.date()


def test_epoch_seconds_are_rounded_down(spark):
    expected = [(ts - EPOCH) // dt.timedelta(seconds=1) for ts in TIMES]
    assert (
        evaluate_on_timestamps(spark, TIMES, periods.to_epoch_seconds("t")) == expected
    )


def test_from_epoch_supports_all_units(spark):
    epoch_values = {
        "seconds": "-2",
        "milliseconds": "1500",
        "microseconds": "7",
        "nanoseconds": "1700000000123456999",
    }
    (actual,) = evaluate_on_dates(
        spark,
        [None],
        *(periods.from_epoch(value, unit) for unit, value in epoch_values.items()),
    )
    microseconds = [(ts - EPOCH) // dt.timedelta(microseconds=1) for ts in actual]
    assert microseconds == [-2_000_000, 1_500_000, 7, 1700000000123456]


def test_nearest_midnight_rounds_noon_up(spark):
    noon = dt.datetime(2024, 2, 29, 12)
    actual = evaluate_on_timestamps(
        spark,
        [noon - dt.timedelta(microseconds=1), noon],
        periods.nearest_midnight("t"),
    )
    assert actual == [dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1)]


def test_periods_since_counts_boundaries_crossed(spark):
    new_year_monday = "TIMESTAMP_NTZ '2024-01-01'"
    period_counts = (
        periods.periods_since("t", unit, new_year_monday) for unit in periods.UNITS
    )
    before_boundary, at_boundary = evaluate_on_timestamps(
        spark,
        [dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1)],
        *period_counts,
    )
    assert set(before_boundary) == {1}
    assert set(at_boundary) == {0}


def test_truncates_pre_epoch_timestamps(spark):
    period_starts = [
        "11-20 10:30:15",
        "11-20 10:30",
        "11-20 10:00",
        "11-20",
        "11-17",
        "11-01",
        "10-01",
        "01-01",
    ]
    truncated = (periods.truncate("t", unit) for unit in periods.UNITS)
    (actual,) = evaluate_on_timestamps(
        spark, [dt.datetime(1969, 11, 20, 10, 30, 15, 7)], *truncated
    )
    assert list(actual) == [
        dt.datetime.fromisoformat(f"1969-{start}") for start in period_starts
    ]


@pytest.mark.parametrize(
    ("end_month", "week_start_day", "shift_year"), [(1, 1, 1), (12, 2, 0), (2, 7, 1)]
)
def test_fiscal_periods_match_reference_4_5_4_calendar(
    spark, end_month, week_start_day, shift_year
):
    def get_fiscal_year_end(year):
        month_end = dt.date(year, end_month, calendar.monthrange(year, end_month)[1])
        candidates = (month_end + n * DAY for n in range(-3, 4))
        return next(
            day for day in candidates if (day + 2 * DAY).isoweekday() == week_start_day
        )

    weeks = [
        (period, week + 1)
        for period, length in enumerate([4, 5, 4] * 4, 1)
        for week in range(length)
    ] + [(12, 5)]
    expected = []
    for year in range(2012, 2025):
        year_start = get_fiscal_year_end(year - 1) + DAY
        year_end = get_fiscal_year_end(year)
        for offset in range((year_end - year_start).days + 1):
            week = offset // 7
            expected.append(
                (
                    year_start + offset * DAY,
                    year - shift_year,
                    year_start,
                    year_end,
                    week + 1,
                    *weeks[week],
                )
            )

    dates_df = table(spark, "date_day DATE", [row[:1] for row in expected])
    actual_df = with_fiscal_period(
        dates_df, "date_day", end_month, week_start_day, shift_year
    ).select(
        "date_day",
        "fiscal_year_number",
        "fiscal_year_start_date",
        "fiscal_year_end_date",
        "fiscal_week_of_year",
        "fiscal_period_number",
        "fiscal_week_of_period",
    )
    assert_rows_equal(actual_df, expected)
