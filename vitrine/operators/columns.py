"""Schema-driven column operations that don't require listing every column."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from vitrine.functions.expressions import quote_name, require_choice

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[str]:
    """Return the column names in order, excluding ``names`` (case-insensitive). Unknown names are ignored."""
    excluded = {name.lower() for name in names}
    return [column for column in df.columns if column.lower() not in excluded]


def select_except(
    df: DataFrame, names: Iterable[str] = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except ``names``, adding an optional prefix and suffix to each column name."""
    selected = columns_except(df, names)
    return df.selectExpr(
        *(
            f"{quote_name(column)} AS {quote_name(prefix + column + suffix)}"
            for column in selected
        )
    )


def empty_to_null(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in all string columns, or only those listed in ``names``."""
    excluded = set() if names is None else set(columns_except(df, names))

    def null_if_empty(name: str, is_string: bool) -> str:
        column = quote_name(name)
        return (
            f"IF({column} = '', NULL, {column}) AS {column}"
            if is_string and name not in excluded
            else column
        )

    return df.selectExpr(
        *(
            null_if_empty(field.name, isinstance(field.dataType, StringType))
            for field in df.schema
        )
    )


def nested_to_json(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Serialize all nested columns, or only those in ``names``, to JSON for sinks that don't support nested types."""
    excluded = set() if names is None else set(columns_except(df, names))
    nested = [
        field.name for field in df.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    json_options = {"ignoreNullFields": "false"}
    return df.withColumns(
        {
            name: F.to_json(quote_name(name), json_options)
            for name in nested
            if name not in excluded
        }
    )


def group_by_first(df: DataFrame, count: int) -> GroupedData:
    """Group by the first ``count`` columns, as ``GROUP BY 1, 2, ...`` does in SQL."""
    require_choice("count", count, range(len(df.columns) + 1))
    return df.groupBy(*map(quote_name, df.columns[:count]))
