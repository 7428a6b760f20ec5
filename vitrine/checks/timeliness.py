"""Data freshness and time series gap checks. ``as_of`` is the reference time and defaults to now in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.checks.groups import GroupCheck
from vitrine.functions import periods
from vitrine.functions.expressions import Expr, literal, to_column
from vitrine.operators.series import Moment, expand_range


def recency(
    column: Expr,
    max_age: int,
    unit: str = "day",
    by_date: bool = False,
    ignore_future: bool = False,
    as_of: Moment | None = None,
) -> GroupCheck:
    """Check that the latest timestamp is at most ``max_age`` periods old. Groups with no timestamps pass.

    ``by_date`` truncates the latest timestamp and the cutoff to midnight. ``ignore_future`` excludes
    timestamps after ``as_of``, so that clock skew can't make a stale feed look fresh.
    """
    as_of_ts = _resolve_as_of(as_of)
    event_ts = periods.to_naive_timestamp(column)
    latest_ts = F.max(
        F.when(event_ts <= as_of_ts, event_ts) if ignore_future else event_ts
    )
    cutoff_ts = periods.add_periods(as_of_ts, -max_age, unit)
    if by_date:
        latest_ts = periods.truncate(latest_ts, "day")
        cutoff_ts = periods.truncate(cutoff_ts, "day")
    return GroupCheck(latest_ts >= cutoff_ts, (latest_ts,))


def recent_data(
    column: Expr, max_age: int, unit: str = "day", as_of: Moment | None = None
) -> GroupCheck:
    """Check `recency`, ignoring future timestamps and failing if no timestamps remain."""
    recency_check = recency(column, max_age, unit, ignore_future=True, as_of=as_of)
    return GroupCheck(recency_check.holds.eqNullSafe(True), recency_check.observed)


def empty_periods(
    df: DataFrame,
    column: Expr,
    unit: str = "day",
    every: int = 1,
    start: Moment | None = None,
    end: Moment | None = None,
    report_if: Expr | None = None,
) -> DataFrame:
    """Return the ``period_start`` of each interval of ``every`` units in ``[start, end)`` that has no rows.

    The bounds default to the earliest and latest dates in ``df``. ``report_if`` is a filter on
    ``period_start`` for excluding intervals where no data is expected, such as nights.
    """
    if every < 1:
        raise ValueError(f"every must be at least 1, not {every}")
    periods_df = (
        df.select(periods.period_number(column, unit).alias("period"))
        .where("period IS NOT NULL")
        .distinct()
    )

    def get_bound(bound: Moment | None, agg_func: str) -> Column:
        if bound is not None:
            return periods.period_number(literal(bound), unit)
        day = periods.period_start(f"{agg_func}(period)", unit).cast("date")
        return periods_df.select(periods.period_number(day, unit)).scalar()

    first = get_bound(start, "min")
    bounds_df = df.sparkSession.range(1, numPartitions=1).select(
        first.alias("first"), get_bound(end, "max").alias("end")
    )
    expected_df = expand_range(
        bounds_df, "0", f"ceil((`end` - first) / {every}) - 1", "span"
    )
    observed_df = periods_df.select(
        F.floor((F.col("period") - first) / every).alias("span")
    )
    gaps_df = expected_df.join(observed_df, "span", "left_anti")
    gap_starts_df = gaps_df.select(
        periods.period_start(f"first + span * {every}", unit).alias("period_start")
    )
    return (
        gap_starts_df
        if report_if is None
        else gap_starts_df.where(to_column(report_if))
    )


def _resolve_as_of(as_of: Moment | None) -> Column:
    return (
        periods.now("UTC")
        if as_of is None
        else periods.to_naive_timestamp(literal(as_of))
    )
