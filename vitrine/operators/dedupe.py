"""Deduplication by key. Rows are deduplicated map-side first, so a hot key shuffles only one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import quote_name


def deduplicate(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key (including null), ordered by SQL expressions like ``"version DESC NULLS LAST"``."""
    window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window}) AS _rank")
        .where("_rank = 1")
        .drop("_rank")
    )


def keep_latest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the largest ``order_by`` values per key. Faster than `deduplicate` on wide rows."""
    return _select_row_per_key(df, key, order_by, "max_by")


def keep_earliest(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` values per key. Nulls sort first."""
    return _select_row_per_key(df, key, order_by, "min_by")


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], aggregate: str
) -> DataFrame:
    non_key_columns = [quote_name(column) for column in df.columns if column not in key]
    agg_expr = f"{aggregate}(struct({', '.join(non_key_columns)}), struct({', '.join(order_by)})) AS _row"
    projection = [
        quote_name(column) if column in key else f"_row.{quote_name(column)}"
        for column in df.columns
    ]
    return df.groupBy(*key).agg(F.expr(agg_expr)).selectExpr(*projection)
