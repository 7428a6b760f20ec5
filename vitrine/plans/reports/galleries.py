"""Reports on gallery placements over time, and calendar tables covering their date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import dates, periods
from vitrine.operators.calendars import date_attributes, with_fiscal_period
from vitrine.operators.coverage import count_covering_intervals
from vitrine.operators.series import expand_range, spanned_days
from vitrine.operators.union import union_all
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

CALENDAR = "date_dimension"
FISCAL_CALENDAR = "fiscal_calendar"

# The fiscal year ends on the Saturday nearest to 31 January, and is labelled with the previous calendar year.
FISCAL_YEAR_END_MONTH = 1


def periods_since_placement(
    spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 3, 1)
) -> DataFrame:
    """Compute each placement's age, as calendar period boundaries crossed, and its duration in months."""
    age_columns = [
        periods.periods_since("valid_from", unit, F.lit(today))
        .cast("int")
        .alias(f"{unit}s_since")
        for unit in ("day", "week", "month", "quarter", "year")
    ]
    duration = (
        periods.periods_between("valid_from", "valid_to", "month")
        .cast("int")
        .alias("months_spanned")
    )
    return read_table(spark, data_dir, "gallery_placements").select(
        "placement_id", *age_columns, duration
    )


def objects_on_view_by_month(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2015, 1, 1),
    end: dt.date = dt.date(2024, 7, 1),
) -> DataFrame:
    """Count active placements, objects and galleries on the first day of each month. The end month is exclusive."""
    months = (end.year - start.year) * 12 + end.month - start.month
    start_month = F.lit(start.replace(day=1))
    # A placement counts towards each month whose first day falls in [valid_from, valid_to).
    first = (
        periods.periods_between(start_month, dates.yesterday("valid_from"), "month") + 1
    )
    last = F.coalesce(
        periods.periods_between(start_month, dates.yesterday("valid_to"), "month"),
        F.lit(months),
    )
    placements = read_table(spark, data_dir, "gallery_placements")
    metrics = {
        "placements": None,
        "objects_on_view": "object_id",
        "galleries": "gallery_number",
    }
    counts = [
        count_covering_intervals(
            placements, first, last, 0, months - 1, distinct
        ).withColumnRenamed("covering", name)
        for name, distinct in metrics.items()
    ]
    return (
        union_all([spark.range(0, months, numPartitions=1).toDF("point"), *counts])
        .groupBy(F.add_months(start_month, F.expr("INT(point)")).alias("month_start"))
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics))
    )


def date_dimension(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the date dimension, with one row per day from the earliest placement start to the latest (exclusive)."""
    warehouse = warehouse or Warehouse.scratch(spark)
    days = spanned_days(read_table(spark, data_dir, "gallery_placements"), "valid_from")
    return warehouse.replace(CALENDAR, date_attributes(days))


def fiscal_calendar(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the 4-5-4 calendar for the fiscal years fully contained in the placements' calendar years."""
    warehouse = warehouse or Warehouse.scratch(spark)
    bounds = read_table(spark, data_dir, "gallery_placements").selectExpr(
        "trunc(min(valid_from), 'year') AS first_day",
        "add_months(trunc(max(valid_from), 'year'), 12) - 1 AS last_day",
    )
    offsets = expand_range(bounds, "0", "datediff(last_day, first_day)", "days")
    days = offsets.selectExpr(
        "first_day + INT(days) AS date_day", "first_day", "last_day"
    )
    calendar = with_fiscal_period(days, year_end_month=FISCAL_YEAR_END_MONTH)
    complete_years = calendar.where(
        "fiscal_year_start_date >= first_day AND fiscal_year_end_date <= last_day"
    )
    return warehouse.replace(
        FISCAL_CALENDAR, complete_years.drop("first_day", "last_day")
    )
