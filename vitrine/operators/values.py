"""Helpers for selecting values and rows: top-N, value counts, scalar subqueries and deterministic sampling."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.expressions import Expr, literal, to_column

_DOUBLE_BITS = 53


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], count: int, row_number_col: str
) -> DataFrame:
    """Return the top ``count`` rows, numbered from 1. Each task keeps only its local top N, avoiding a full sort.

    The results are merged in a single task, so for a large ``count`` use `vitrine.operators.slices.with_row_number`.
    """
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(row_number_col), "*"
    )


def value_counts(df: DataFrame, column: Expr) -> DataFrame:
    """Return each distinct ``value`` of a column, including null, with its ``row_count``."""
    return df.groupBy(to_column(column).alias("value")).agg(
        F.expr("count(*) AS row_count")
    )


def most_frequent(
    df: DataFrame, column: Expr, count: int, default: Any = None
) -> DataFrame:
    """Return the top ``count`` rows of `value_counts` with a ``value_rank``. Ties sort by ascending value, nulls last.

    If ``df`` is empty and ``default`` is set, that value is returned with a count of 0.
    """
    counts = value_counts(df, column)
    if default is not None:
        counts = counts.union(
            df.sparkSession.range(1, numPartitions=1).select(literal(default), F.lit(0))
        )
    ranked = top_n_rows(
        counts, [F.desc("row_count"), F.asc_nulls_last("value")], count, "value_rank"
    )
    return ranked.where("row_count > 0 OR value_rank = 1")


def column_values(
    df: DataFrame,
    column: Expr,
    order_by: Expr = "count(*)",
    ascending: bool = False,
    count: int | None = None,
    default: Sequence[Any] = (),
) -> list[Any]:
    """Collect a column's distinct values for use in a pivot, sorted by the aggregate ``order_by``.

    ``count`` limits the number of values, and ``default`` is returned for an empty DataFrame. The values are
    collected to the driver, so use this for low-cardinality columns; `value_counts` works at any cardinality.
    """
    grouped = df.groupBy(to_column(column).alias("value")).agg(
        to_column(order_by).alias("weight")
    )
    ordered = grouped.orderBy(
        F.asc_nulls_last("weight") if ascending else F.desc("weight"),
        F.asc_nulls_last("value"),
    )
    return [
        value
        for value, _ in (ordered if count is None else ordered.limit(count)).collect()
    ] or list(default)


def scalar_subquery(df: DataFrame, default: Any = None) -> Column:
    """Convert a DataFrame with one column and at most one row into a scalar subquery expression.

    It is evaluated once, at query execution. ``default`` is used if there is no row or the value is null.
    """
    return df.scalar() if default is None else F.coalesce(df.scalar(), literal(default))


def deterministic_rand(*key_cols: Column | str, seed: int = 0) -> Column:
    """Return a hash-based pseudorandom number, uniform in [0, 1) and independent across keys and seeds.

    Unlike ``rand``, it depends on neither partitioning nor row order, so retried tasks produce the same values.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a DDL ``schema``. Evaluating it requires no Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"ARRAY<STRUCT<{schema}>>"))
    )
