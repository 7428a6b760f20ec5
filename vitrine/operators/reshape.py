"""Pivot, crosstab and unpivot operations."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import (
    Expr,
    literal,
    quote_name,
    quote_text,
    require_choice,
    to_column,
)
from vitrine.functions.text import slugify_name
from vitrine.operators.columns import columns_except
from vitrine.operators.joins import lookup_join
from vitrine.operators.series import expand_range
from vitrine.operators.slices import with_row_number
from vitrine.session import materialize

_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": F.like,
    "ilike": F.ilike,
}
_DISTINCT_AGGREGATES = {"count": F.count_distinct, "sum": F.sum_distinct}


def pivot_columns(
    column: Expr,
    values: Iterable[Any],
    aggregate: str = "sum",
    compare: str = "=",
    then: Expr = "1",
    otherwise: Expr = "0",
    distinct: bool = False,
    prefix: str = "",
    suffix: str = "",
    slug_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value, using ``then`` where ``column`` matches and ``otherwise`` elsewhere.

    Each is aliased as ``prefix`` + value + ``suffix``; ``slug_names`` converts the alias to a safe identifier.
    Pass the results of several calls to one ``agg`` to compute multiple pivots in a single pass.
    """
    require_choice("compare", compare, _COMPARISONS)
    if distinct:
        require_choice("a distinct aggregate", aggregate, _DISTINCT_AGGREGATES)
    pivot_column = to_column(column)
    then_value = to_column(then)
    else_value = to_column(otherwise)
    agg_exprs = []
    for value in values:
        case_expr = F.when(
            _COMPARISONS[compare](pivot_column, literal(value)), then_value
        ).otherwise(else_value)
        agg_expr = (
            _DISTINCT_AGGREGATES[aggregate](case_expr)
            if distinct
            else F.call_function(aggregate, case_expr)
        )
        name = f"{prefix}{value}{suffix}"
        agg_exprs.append(agg_expr.alias(slugify_name(name) if slug_names else name))
    return agg_exprs


class Crosstab:
    """Row counts by ``row_keys`` and non-null ``pivot_column`` value, with no limit on cardinality.

    Each pivot value is cast to a string column name. Columns are ranked from 1 by descending total, then by name.
    """

    def __init__(
        self, df: DataFrame, row_keys: Sequence[str], pivot_column: Expr
    ) -> None:
        self._rows = list(row_keys)
        self._counts = materialize(
            df.groupBy(
                *row_keys, to_column(pivot_column).cast("string").alias("column_name")
            ).count()
        )
        totals = (
            self._counts.where("column_name IS NOT NULL")
            .groupBy("column_name")
            .agg(F.expr("-sum(count) AS lack"))
        )
        self._ranks = materialize(
            with_row_number(
                materialize(totals), ["lack", "column_name"], "column_rank"
            ).drop("lack")
        )
        self._width = self._ranks.count()

    def cells(self) -> DataFrame:
        """Return the ``row_count`` and ``column_rank`` for each key and ``column_name``, including zero counts."""
        keys = self._counts.select(*self._rows).distinct()
        zeros = expand_range(keys, "1", str(self._width), "column_rank").withColumn(
            "count", F.lit(0)
        )
        counts = lookup_join(self._counts, self._ranks, "column_name", "inner").drop(
            "column_name"
        )
        cells = (
            zeros.unionByName(counts)
            .groupBy(*self._rows, "column_rank")
            .agg(F.expr("sum(count) AS row_count"))
        )
        named_cells = lookup_join(cells, self._ranks, "column_rank", "inner")
        return named_cells.select(
            *self._rows, "column_name", F.col("column_rank").cast("int"), "row_count"
        )

    def wide_tables(self, columns_per_table: int = 1000) -> Iterator[DataFrame]:
        """Yield wide DataFrames with one row per key and up to ``columns_per_table`` pivot columns, in rank order."""
        for offset in range(0, max(self._width, 1), columns_per_table):
            ranked = self._ranks.where(
                F.col("column_rank").between(offset + 1, offset + columns_per_table)
            ).collect()
            names = [
                row.column_name
                for row in sorted(ranked, key=lambda row: row.column_rank)
            ]
            entries = F.when(
                F.col("column_name").isin(names), F.struct("column_name", "count")
            )
            grouped = self._counts.groupBy(*self._rows).agg(
                F.map_from_entries(F.collect_list(entries)).alias("_cells")
            )
            columns = (
                f"coalesce(_cells[{quote_text(name)}], 0) AS {quote_name(name)}"
                for name in names
            )
            yield grouped.selectExpr(*self._rows, *columns)


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    value_type: str = "STRING",
    name_column: str = "field_name",
    value_column: str = "value",
) -> DataFrame:
    """Unpivot all columns not in ``keep`` or ``remove`` into rows in a single scan, preserving null values."""
    value_columns = columns_except(df, [*keep, *remove])
    entries = ", ".join(
        f"({quote_text(name)}, CAST({quote_name(name)} AS {value_type}))"
        for name in value_columns
    )
    array = (
        f"array({entries})"
        if value_columns
        else f"CAST(array() AS ARRAY<STRUCT<name: STRING, value: {value_type}>>)"
    )
    return df.selectExpr(
        *map(quote_name, keep),
        f"inline({array}) AS ({quote_name(name_column)}, {quote_name(value_column)})",
    )
