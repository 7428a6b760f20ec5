"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import Expr, quote_name, to_column
from vitrine.operators.slices import SLICE, SORT_KEY, with_slice
from vitrine.session import materialize


def exact_quantiles(
    df: DataFrame,
    column: Expr,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's number of non-null values n as ``value_count``, plus one column per named quantile.

    Quantile q is linearly interpolated at position q * (n - 1) of the sorted values. Spark's built-in
    ``percentile`` holds a group's distinct values in a single task's memory. This function instead counts values
    per slice of the sort order and sorts only the slices that contain a requested position.
    """
    _validate_quantiles(quantiles)
    positions = {
        name: f"({float(q)!r}D * (value_count - 1))" for name, q in quantiles.items()
    }
    counts = materialize(_value_counts_by_slice(df, column, group_by))
    slice_window = (
        f"PARTITION BY _group, {SLICE} ORDER BY _value ROWS UNBOUNDED PRECEDING"
    )
    ranked = counts.join(
        _find_quantile_slices(counts, positions.values()), ["_group", SLICE]
    ).selectExpr(
        *(["_group.*"] if group_by else []),
        "_value",
        "value_count",
        f"values_before + sum(n) OVER ({slice_window}) AS _values_through",
    )
    return ranked.groupBy(*group_by).agg(
        F.expr("coalesce(max(value_count), 0) AS value_count"),
        *(
            F.expr(f"{_interpolation_sql(pos)} AS {quote_name(name)}")
            for name, pos in positions.items()
        ),
    )


def approximate_quantiles(
    df: DataFrame,
    column: Expr,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate `exact_quantiles` in one pass with a mergeable sketch. Rank error is at most n / ``accuracy``."""
    _validate_quantiles(quantiles)
    value = to_column(column).cast("double")
    aggregated = df.groupBy(*group_by).agg(
        F.count(value).alias("value_count"),
        F.percentile_approx(
            value, [float(q) for q in quantiles.values()], accuracy
        ).alias("_estimates"),
    )
    estimates = [
        f"_estimates[{i}] AS {quote_name(name)}" for i, name in enumerate(quantiles)
    ]
    return aggregated.selectExpr("* EXCEPT (_estimates)", *estimates)


def _value_counts_by_slice(
    df: DataFrame, column: Expr, group_by: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` and slice id of each ``_group`` and ``_value`` pair."""
    group = F.struct(*group_by) if group_by else F.lit(0)
    values = df.select(
        group.alias("_group"), to_column(column).cast("double").alias("_value")
    )
    # Slice boundaries are sampled from the materialized counts, so the input is scanned only once.
    counts = materialize(
        values.groupBy("_group", "_value").agg(F.expr("count(_value) AS n"))
    )
    keyed = counts.selectExpr("*", f"(_group, _value) AS {SORT_KEY}")
    return with_slice(keyed).select("_group", SLICE, "_value", "n")


def _find_quantile_slices(counts: DataFrame, positions: Iterable[str]) -> DataFrame:
    """Return the slices needed to interpolate ``positions`` in each group, or every slice of an all-null group.

    Each row includes the group's ``value_count`` and ``values_before``, its number of values in earlier slices.
    """
    running_window = f"PARTITION BY _group ORDER BY {SLICE} ROWS UNBOUNDED PRECEDING"
    conditions = [
        f"(ceil({pos}) >= values_before AND floor({pos}) < values_before + n)"
        for pos in positions
    ]
    return (
        counts.groupBy("_group", SLICE)
        .agg(F.expr("sum(n) AS n"))
        .selectExpr("*", f"sum(n) OVER ({running_window}) - n AS values_before")
        .selectExpr("*", "sum(n) OVER (PARTITION BY _group) AS value_count")
        .where(" OR ".join(["value_count = 0", *conditions]))
        .drop("n")
    )


def _interpolation_sql(position: str) -> str:
    """Build SQL to interpolate at ``position``. The value at index i is the smallest with a cumulative count > i."""
    lower, upper = (
        f"min(IF(_values_through > {round_fn}({position}), _value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} % 1))"


def _validate_quantiles(quantiles: Mapping[str, float]) -> None:
    if not quantiles or not all(0 <= q <= 1 for q in quantiles.values()):
        raise ValueError("give at least one quantile, each from 0 to 1")
