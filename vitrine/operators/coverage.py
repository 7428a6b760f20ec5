"""Count the intervals that cover each point in an integer range.

A range join would produce one row per interval and point. Instead, each interval is encoded as one bitmask
per 63-point block it overlaps. Masks are merged and counted before being exploded into points.
For distinct counts, masks with the same key are OR-ed so that its overlapping intervals count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import Expr, to_column

_BLOCK_SIZE = 63


def count_covering_intervals(
    df: DataFrame,
    start: Expr,
    end: Expr,
    min_point: int,
    max_point: int,
    distinct: str | None = None,
) -> DataFrame:
    """Count the rows ``covering`` each ``point`` from ``min_point`` to ``max_point``, omitting uncovered points.

    A row covers ``start`` to ``end`` inclusive. Rows with null or reversed bounds are ignored.
    If ``distinct`` is set, count the distinct non-null values of that column instead of rows.
    """
    intervals = df.withColumns({"_first": to_column(start), "_last": to_column(end)})
    clipped = intervals.where(
        f"_first <= _last AND _first <= {max_point} AND _last >= {min_point}"
    ).selectExpr(
        f"{distinct or 'NULL'} AS counted",
        f"greatest(_first, {min_point}) - {min_point} AS first",
        f"least(_last, {max_point}) - {min_point} AS last",
    )
    from_bit = f"greatest(first - block * {_BLOCK_SIZE}, 0)"
    to_bit = f"least(last - block * {_BLOCK_SIZE}, {_BLOCK_SIZE - 1})"
    masks = clipped.selectExpr(
        "*",
        f"explode(sequence(first DIV {_BLOCK_SIZE}, last DIV {_BLOCK_SIZE})) AS block",
    ).selectExpr(
        "counted",
        "block",
        f"shiftleft(-1L, {from_bit}) & ~shiftleft(-2L, {to_bit}) AS mask",
    )
    if distinct:
        masks = (
            masks.where("counted IS NOT NULL")
            .groupBy("counted", "block")
            .agg(F.expr("bit_or(mask) AS mask"))
        )
    return (
        masks.groupBy("block", "mask")
        .count()
        .selectExpr("*", f"explode(sequence(0, {_BLOCK_SIZE - 1})) AS bit")
        .where("bit_get(mask, bit) = 1")
        .groupBy(F.expr(f"{min_point} + block * {_BLOCK_SIZE} + bit AS point"))
        .agg(F.expr("sum(count) AS covering"))
    )
