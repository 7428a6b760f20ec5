"""Date part and relative date functions.

Non-ISO weeks run from Sunday to Saturday and ISO weeks from Monday to Sunday. The relative date functions
accept a reference date, which defaults to `today` and can be pinned for deterministic reruns and tests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions import periods
from vitrine.functions.expressions import Expr, to_column


def today(
    timezone: str = periods.DEFAULT_TIMEZONE, as_of: Expr | None = None
) -> Column:
    """Return the date in ``timezone`` at the UTC timestamp ``as_of``, which defaults to now."""
    return (
        periods.now(timezone)
        if as_of is None
        else periods.convert_timezone(as_of, timezone)
    ).cast("date")


def day_name(day: Expr, short: bool = True) -> Column:
    """Return the English weekday name, e.g. Sun or Sunday."""
    return F.date_format(_date_or_today(day), "E" if short else "EEEE")


def month_name(day: Expr, short: bool = True) -> Column:
    """Return the English month name, e.g. Nov or November."""
    return F.date_format(_date_or_today(day), "MMM" if short else "MMMM")


def day_of_week(day: Expr, iso: bool = True) -> Column:
    """Return the day of the week (1-7), starting on Monday, or on Sunday if ``iso`` is false."""
    return (
        F.weekday(_date_or_today(day)) + 1 if iso else F.dayofweek(_date_or_today(day))
    )


def week_start(day: Expr) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.next_day(F.date_sub(_date_or_today(day), 7), "Sun")


def week_end(day: Expr) -> Column:
    """Return the Saturday on or after ``day``."""
    return F.next_day(F.date_sub(_date_or_today(day), 1), "Sat")


def iso_week_start(day: Expr) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(_date_or_today(day), "week")


def iso_week_end(day: Expr) -> Column:
    """Return the Sunday on or after ``day``."""
    return F.next_day(F.date_sub(_date_or_today(day), 1), "Sun")


def week_of_year(day: Expr) -> Column:
    """Return the week number, where week 1 is January 1-7 regardless of weekday."""
    return F.ceil(F.dayofyear(_date_or_today(day)) / 7).cast("int")


def iso_week_of_year(day: Expr) -> Column:
    """Return the ISO 8601 week number."""
    return F.weekofyear(_date_or_today(day))


def days_away(count: int | Column, day: Expr | None = None) -> Column:
    """Return the date ``count`` days after ``day``."""
    return F.date_add(_date_or_today(day), count)


def days_ago(count: int | Column, day: Expr | None = None) -> Column:
    """Return the date ``count`` days before ``day``."""
    return days_away(-count, day)


def weeks_away(count: int | Column, day: Expr | None = None) -> Column:
    """Return the Monday of the week ``count`` weeks after ``day``."""
    return iso_week_start(days_away(7 * count, day))


def weeks_ago(count: int | Column, day: Expr | None = None) -> Column:
    """Return the Monday of the week ``count`` weeks before ``day``."""
    return weeks_away(-count, day)


def months_away(count: int | Column, day: Expr | None = None) -> Column:
    """Return the first day of the month ``count`` months after ``day``."""
    return F.add_months(F.trunc(_date_or_today(day), "month"), count)


def months_ago(count: int | Column, day: Expr | None = None) -> Column:
    """Return the first day of the month ``count`` months before ``day``."""
    return months_away(-count, day)


def yesterday(day: Expr | None = None) -> Column:
    """Return the previous day."""
    return days_ago(1, day)


def tomorrow(day: Expr | None = None) -> Column:
    """Return the next day."""
    return days_away(1, day)


def last_week(day: Expr | None = None) -> Column:
    """Return the Monday of the previous week."""
    return weeks_ago(1, day)


def next_week(day: Expr | None = None) -> Column:
    """Return the Monday of the next week."""
    return weeks_away(1, day)


def last_month(day: Expr | None = None) -> Column:
    """Return the first day of the previous month."""
    return months_ago(1, day)


def next_month(day: Expr | None = None) -> Column:
    """Return the first day of the next month."""
    return months_away(1, day)


def last_month_name(day: Expr | None = None, short: bool = True) -> Column:
    """Return the `month_name` of the previous month."""
    return month_name(last_month(day), short)


def next_month_name(day: Expr | None = None, short: bool = True) -> Column:
    """Return the `month_name` of the next month."""
    return month_name(next_month(day), short)


def last_month_number(day: Expr | None = None) -> Column:
    """Return the number (1-12) of the previous month."""
    return F.month(last_month(day))


def next_month_number(day: Expr | None = None) -> Column:
    """Return the number (1-12) of the next month."""
    return F.month(next_month(day))


def _date_or_today(day: Expr | None) -> Column:
    return today() if day is None else F.to_date(to_column(day))
