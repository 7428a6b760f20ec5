"""Union DataFrames, with support for schema drift."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from vitrine.functions.expressions import Expr, quote_name, to_column


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables with `union_all`, prepending a ``source_column`` that holds each table's key in ``tables``."""
    return union_all(
        table.select(F.lit(name).alias(source_column), "*")
        for name, table in tables.items()
    )


def union_relations(
    tables: Mapping[str, DataFrame],
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    column_types: Mapping[str, str | DataType] | None = None,
    source_column: str | None = "source_relation",
    where: Expr | None = None,
) -> DataFrame:
    """Union named tables whose columns may be missing, reordered or of different types.

    Columns are matched by name, case-insensitively, and ordered by first appearance. Each is cast to its type
    in the first table that contains it, unless overridden in ``column_types``. ``where`` filters each
    table before casting, and ``source_column``, unless None, records each row's source table.
    """
    if include and exclude:
        raise ValueError("give either include or exclude, not both")
    if not tables:
        raise ValueError("there are no tables to stack")
    included = {name.lower() for name in include}
    excluded = {name.lower() for name in exclude}
    overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }
    merged_schema: dict[str, StructField] = {}
    for field in (field for table in tables.values() for field in table.schema):
        name = field.name.lower()
        if name not in excluded and (not included or name in included):
            merged_schema.setdefault(name, field)
    if not merged_schema:
        raise ValueError("no columns are left to stack")

    def align_schema(table: DataFrame) -> DataFrame:
        existing_columns = {
            column.lower(): quote_name(column) for column in table.columns
        }
        filtered = table if where is None else table.where(to_column(where))
        projection = [
            F.expr(existing_columns.get(name, "NULL"))
            .cast(overrides.get(name, field.dataType))
            .alias(field.name)
            for name, field in merged_schema.items()
        ]
        return filtered.select(projection)

    aligned = {name: align_schema(table) for name, table in tables.items()}
    return (
        union_all(aligned.values())
        if source_column is None
        else union_with_source(aligned, source_column)
    )
