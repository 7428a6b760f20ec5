"""Date dimension and 4-5-4 fiscal calendar.

Every attribute is computed from the date itself, so fact tables get their fiscal period without a join
and no date is out of range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import dates
from vitrine.functions.expressions import Expr, require_choice, to_column

_WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def date_attributes(df: DataFrame, day: Expr = "date_day") -> DataFrame:
    """Return 36 date dimension columns: each day's week, month, quarter and year, and their prior-year equivalents.

    Prior-year week columns use the date 364 days earlier, which falls on the same weekday.
    Prior-year month columns use the same date one calendar year earlier.
    """
    date = to_column(day).cast("date")
    date_last_year = F.add_months(date, -12)
    weekday_last_year = F.date_sub(date, 364)
    quarter_start = F.trunc(date, "quarter")
    year_start = F.trunc(date, "year")
    attributes = {
        "date_day": date,
        "prior_date_day": dates.yesterday(date),
        "next_date_day": dates.tomorrow(date),
        "prior_year_date_day": date_last_year,
        "prior_year_over_year_date_day": weekday_last_year,
        "day_of_week": dates.day_of_week(date, iso=False),
        "day_of_week_iso": dates.day_of_week(date),
        "day_of_week_name": dates.day_name(date, short=False),
        "day_of_week_name_short": dates.day_name(date),
        "day_of_month": F.dayofmonth(date),
        "day_of_year": F.dayofyear(date),
        "week_start_date": dates.week_start(date),
        "week_end_date": dates.week_end(date),
        "prior_year_week_start_date": dates.week_start(weekday_last_year),
        "prior_year_week_end_date": dates.week_end(weekday_last_year),
        "week_of_year": dates.week_of_year(date),
        "iso_week_start_date": dates.iso_week_start(date),
        "iso_week_end_date": dates.iso_week_end(date),
        "prior_year_iso_week_start_date": dates.iso_week_start(weekday_last_year),
        "prior_year_iso_week_end_date": dates.iso_week_end(weekday_last_year),
        "iso_week_of_year": dates.iso_week_of_year(date),
        "prior_year_week_of_year": dates.week_of_year(weekday_last_year),
        "prior_year_iso_week_of_year": dates.iso_week_of_year(weekday_last_year),
        "month_of_year": F.month(date),
        "month_name": dates.month_name(date, short=False),
        "month_name_short": dates.month_name(date),
        "month_start_date": F.trunc(date, "month"),
        "month_end_date": F.last_day(date),
        "prior_year_month_start_date": F.trunc(date_last_year, "month"),
        "prior_year_month_end_date": F.last_day(date_last_year),
        "quarter_of_year": F.quarter(date),
        "quarter_start_date": quarter_start,
        "quarter_end_date": _period_end_date(quarter_start, months=3),
        "year_number": F.year(date),
        "year_start_date": year_start,
        "year_end_date": _period_end_date(year_start, months=12),
    }
    return df.select(*attributes.values()).toDF(*attributes)


def with_fiscal_year(
    df: DataFrame,
    day: Expr = "date_day",
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Add the fiscal year, its start and end dates, and the fiscal week for each day.

    A fiscal year consists of whole weeks and ends with the week whose last day is nearest to the end of
    ``year_end_month``. Its number is that month's calendar year minus ``shift_year``.
    Weeks start on ``week_start_day``, from 1 for Sunday to 7 for Saturday.
    """
    require_choice("year_end_month", year_end_month, range(1, 13))
    require_choice("week_start_day", week_start_day, range(1, 8))
    weekday = _WEEKDAYS[week_start_day - 1]
    week_start = F.next_day(F.date_sub(to_column(day).cast("date"), 7), weekday)
    # A week belongs to the 12-month period containing its midpoint. `_opening` is that period's start date.
    nominal_start = f"add_months(trunc(add_months(week_start_date + 3, -{year_end_month}), 'year'), {year_end_month})"
    weeks = df.withColumn("week_start_date", week_start).selectExpr(
        "*", f"{nominal_start} AS _opening"
    )
    return weeks.selectExpr(
        "* EXCEPT (week_start_date, _opening)",
        f"year(add_months(_opening, 11)) - {shift_year} AS fiscal_year_number",
        f"next_day(_opening - 4, '{weekday}') AS fiscal_year_start_date",
        f"next_day(add_months(_opening, 12) - 4, '{weekday}') - 1 AS fiscal_year_end_date",
        "week_start_date",
        "week_start_date + 6 AS week_end_date",
        "CAST(datediff(week_start_date + 3, _opening) DIV 7 + 1 AS INT) AS fiscal_week_of_year",
    )


def with_fiscal_period(
    df: DataFrame,
    day: Expr = "date_day",
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Add the `with_fiscal_year` columns and the 4-5-4 fiscal period for each day.

    Each quarter has 13 weeks, in periods of 4, 5 and 4. Week 53 is assigned to the year's last period.
    """
    start_weeks = [13 * quarter + week for quarter in range(4) for week in (1, 5, 10)]
    period = " + ".join(f"INT(fiscal_week_of_year >= {week})" for week in start_weeks)
    fiscal_df = with_fiscal_year(df, day, year_end_month, week_start_day, shift_year)
    return fiscal_df.selectExpr("*", f"{period} AS _period").selectExpr(
        "* EXCEPT (_period)",
        f"fiscal_week_of_year - element_at(array{tuple(start_weeks)}, _period) + 1 AS fiscal_week_of_period",
        "_period AS fiscal_period_number",
        "CAST((_period + 2) DIV 3 AS INT) AS fiscal_quarter_number",
        "(_period - 1) % 3 + 1 AS fiscal_period_of_quarter",
    )


def _period_end_date(start_date: Column, months: int) -> Column:
    return F.last_day(F.add_months(start_date, months - 1))
