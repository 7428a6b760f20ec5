"""Distribution checks: quantile bounds and outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.checks.rules import is_within_bounds
from vitrine.functions import periods
from vitrine.functions.arithmetic import log_natural
from vitrine.functions.expressions import Expr, literal, to_column
from vitrine.operators.quantiles import exact_quantiles
from vitrine.operators.series import Moment


def quantile_out_of_bounds(
    df: DataFrame,
    column: Expr,
    quantile: float = 0.5,
    min_value: float | None = None,
    max_value: float | None = None,
    strictly: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose exact quantile (the median by default) is out of bounds, with its value as ``observed``."""
    quantiles_df = exact_quantiles(df, column, {"observed": quantile}, group_by).drop(
        "value_count"
    )
    return quantiles_df.where(
        ~is_within_bounds(F.col("observed"), min_value, max_value, strictly)
    )


def outlying_groups(
    df: DataFrame, column: Expr, group_by: Sequence[str] = (), sigmas: float = 3
) -> DataFrame:
    """Return groups whose ``total`` is more than ``sigmas`` standard deviations from the mean of all totals.

    Each row includes that ``mean``, the sample ``stdev`` and the group's z-score as ``sigma``. At least two
    groups are required, so the check always passes without ``group_by``.
    """
    value_col = to_column(column)
    totals_df = (
        df.where(value_col.isNotNull())
        .groupBy(*group_by)
        .agg(F.sum(value_col).alias("total"))
    )
    stats = totals_df.selectExpr(
        "(avg(total) AS mean, stddev_samp(total) AS stdev)"
    ).scalar()
    scored_df = totals_df.withColumn("_spread", stats).selectExpr(
        "* EXCEPT (_spread)",
        "_spread.*",
        "try_divide(total - _spread.mean, _spread.stdev) AS sigma",
    )
    return scored_df.where(F.abs("sigma") > sigmas)


def outlying_periods(
    df: DataFrame,
    column: Expr,
    time_column: Expr,
    unit: str = "day",
    group_by: Sequence[str] = (),
    lookback_periods: int = 1,
    trend_periods: int = 7,
    test_periods: int = 14,
    min_sigma: float = -3,
    max_sigma: float = 3,
    take_diffs: bool = True,
    take_logs: bool = True,
    as_of: Moment | None = None,
) -> DataFrame:
    """Return recent periods whose ``total`` is an outlier, based on a rolling z-score.

    A period's level is its total, or the total's natural log with ``take_logs``; null or undefined levels
    become 0. ``test_value`` is that level, minus the level ``lookback_periods`` earlier with ``take_diffs``.
    ``sigma`` is its z-score against the ``rolling_mean`` and ``rolling_stdev`` of the preceding ``trend_periods``.
    Only the ``test_periods`` before the period containing ``as_of`` are tested. Periods without rows are
    skipped rather than zero-filled. The windows run over aggregated totals, so partition size is bounded by
    the number of periods rather than the number of input rows.
    """
    totals_df = (
        df.where(to_column(time_column).isNotNull())
        .groupBy(*group_by, periods.period_number(time_column, unit).alias("_period"))
        .agg(F.sum(to_column(column)).alias("total"))
    )
    period_window = Window.partitionBy(*group_by).orderBy("_period")
    frame = period_window.rowsBetween(-trend_periods, -1)
    level = F.coalesce(
        log_natural("total") if take_logs else F.col("total").cast("double"), F.lit(0.0)
    )
    test_value = (
        level - F.lag(level, lookback_periods, 0.0).over(period_window)
        if take_diffs
        else level
    )
    stats = {
        "rolling_mean": F.avg("test_value").over(frame),
        "rolling_stdev": F.stddev("test_value").over(frame),
    }
    scored_df = totals_df.withColumn("test_value", test_value).withColumns(stats)

    current_period = periods.period_number(
        periods.now("UTC") if as_of is None else literal(as_of), unit
    )
    recent_df = scored_df.where(
        F.col("_period").between(current_period - test_periods, current_period - 1)
    ).select(
        *group_by,
        periods.period_start("_period", unit).alias("period_start"),
        "total",
        "test_value",
        *stats,
        F.expr("try_divide(test_value - rolling_mean, rolling_stdev) AS sigma"),
    )
    return recent_df.where(~F.col("sigma").between(min_sigma, max_sigma))
