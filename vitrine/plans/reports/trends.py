"""Web traffic over time. Hits delivered more than once are deduplicated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import dates, periods
from vitrine.functions.expressions import literal
from vitrine.operators.calendars import with_fiscal_period
from vitrine.operators.series import date_spine
from vitrine.operators.union import union_all
from vitrine.operators.values import create_literal_df
from vitrine.plans.reports.galleries import FISCAL_YEAR_END_MONTH
from vitrine.sources.tables import read_distinct_hits, read_table

# Reporting periods as (unit, offset from the current period). Each spans one day, week or month.
RELATIVE_PERIODS = {
    "today": ("day", 0),
    "yesterday": ("day", -1),
    "tomorrow": ("day", 1),
    "7_days_ago": ("day", -7),
    "7_days_away": ("day", 7),
    "last_week": ("week", -1),
    "next_week": ("week", 1),
    "4_weeks_ago": ("week", -4),
    "4_weeks_away": ("week", 4),
    "last_month": ("month", -1),
    "next_month": ("month", 1),
    "12_months_ago": ("month", -12),
    "3_months_away": ("month", 3),
}

_PERIOD_START_FUNCTIONS = {
    "day": dates.days_away,
    "week": dates.weeks_away,
    "month": dates.months_away,
}

_MAX_DAYS_PER_UNIT = {"day": 1, "week": 7, "month": 31}

# Every reporting period starts within this lookback, so the scan can skip files with older hits. It includes
# the elapsed part of the current period, plus a one-day margin for clock changes such as DST.
_MAX_LOOKBACK = dt.timedelta(
    1 + max(_MAX_DAYS_PER_UNIT[unit] * (1 - n) for unit, n in RELATIVE_PERIODS.values())
)


def relative_period_hits(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2024, 3, 1, 5),
    zone: str = periods.DEFAULT_TIMEZONE,
) -> DataFrame:
    """Count hits per relative period (yesterday, last week, next month, etc.) in the given time zone."""
    period_days = _relative_period_days(spark, dates.today(zone, literal(as_of)))
    hits = (
        read_table(spark, data_dir, "page_hits")
        .where(F.col("hit_at") >= literal(as_of - _MAX_LOOKBACK))
        .select(
            "hit_id",
            periods.convert_timezone("hit_at", zone).cast("date").alias("local_day"),
        )
    )
    # The periods total fewer than 200 days, so they are safe to broadcast. The union preserves periods with no hits.
    hit_counts = (
        union_all([period_days, hits.join(F.broadcast(period_days), "local_day")])
        .groupBy("period_name", "period_start")
        .agg(F.expr("count(DISTINCT hit_id) AS hits"))
    )
    return hit_counts.select(
        "period_name",
        "period_start",
        F.month("period_start").alias("month_number"),
        dates.month_name("period_start", short=False).alias("month_name"),
        "hits",
    )


def hits_by_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits, visitors and bytes by period of the 4-5-4 fiscal calendar."""
    hits = read_distinct_hits(
        spark, data_dir, "hit_at", "visitor_id", "total_bytes"
    ).where("hit_at IS NOT NULL")
    period_start = F.expr(
        "week_start_date - 7 * (fiscal_week_of_period - 1) AS period_start"
    )
    return (
        with_fiscal_period(hits, "hit_at", FISCAL_YEAR_END_MONTH)
        .groupBy("fiscal_year_number", "fiscal_period_number", period_start)
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("count(DISTINCT visitor_id) AS visitors"),
            F.expr("coalesce(sum(total_bytes), 0) AS total_bytes"),
        )
    )


def hits_year_over_year(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 7, 1),
) -> DataFrame:
    """Compare daily hits year over year from ``start`` to ``end`` (exclusive), and include weekly totals."""
    day = F.col("date_day")
    # Each metric sums the daily hit counts over these dates.
    metric_days = {
        "hits": F.array(day),
        "hits_364_days_before": F.array(dates.days_ago(364, day)),
        "hits_year_before": F.array(F.add_months(day, -12)),
        "week_hits": F.sequence(dates.week_start(day), dates.week_end(day)),
        "iso_week_hits": F.sequence(dates.iso_week_start(day), dates.iso_week_end(day)),
    }
    metric_spine = (
        date_spine(spark, "day", start, end)
        .selectExpr("DATE(date_day) AS date_day")
        .withColumns(metric_days)
        .unpivot("date_day", list(metric_days), "figure", "days")
        .selectExpr("date_day", "figure", "explode(days) AS hit_day")
    )
    earliest = periods.add_periods(F.lit(start), -1, "year")
    latest = periods.add_periods(F.lit(end), 1, "week")
    hits = read_distinct_hits(spark, data_dir, "hit_at").where(
        F.col("hit_at").between(earliest, latest)
    )
    # The date filter bounds the number of daily rows by the report's date range, so they are safe to broadcast.
    daily_counts = F.broadcast(hits.groupBy(F.expr("DATE(hit_at) AS hit_day")).count())
    metrics_df = (
        metric_spine.join(daily_counts, "hit_day", "left")
        .groupBy("date_day")
        .agg(
            *(
                F.expr(
                    f"coalesce(sum(count) FILTER (WHERE figure = '{name}'), 0) AS {name}"
                )
                for name in metric_days
            )
        )
    )
    ratio = "try_divide(hits, hits_364_days_before) AS year_over_year"
    return metrics_df.selectExpr(
        "* EXCEPT (week_hits, iso_week_hits)", ratio, "week_hits", "iso_week_hits"
    )


def _relative_period_days(spark: SparkSession, today: Column) -> DataFrame:
    """Expand `RELATIVE_PERIODS` to one row per period and ``local_day``, with ``period_name`` and ``period_start``."""
    periods_df = create_literal_df(
        spark,
        [(name, unit, offset) for name, (unit, offset) in RELATIVE_PERIODS.items()],
        "period_name STRING, unit STRING, distance INT",
    )

    def build_day_sequence(unit: str) -> Column:
        first_day = _PERIOD_START_FUNCTIONS[unit](F.col("distance"), today)
        last_day = dates.yesterday(periods.add_periods(first_day, 1, unit))
        return F.when(F.col("unit") == unit, F.sequence(first_day, last_day))

    date_ranges = periods_df.withColumn(
        "days", F.coalesce(*map(build_day_sequence, _PERIOD_START_FUNCTIONS))
    )
    return date_ranges.selectExpr(
        "period_name", "days[0] AS period_start", "explode(days) AS local_day"
    )
