"""Checks on a column's distinct values and their frequencies. They operate on aggregates, not individual rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.checks.rows import should_check_row
from vitrine.checks.rules import is_in_values
from vitrine.functions.expressions import Expr, literal, to_column
from vitrine.operators.reshape import unpivot
from vitrine.operators.values import most_frequent


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness check based on `repeated_keys`. A suite batches these checks into a single scan."""

    columns: Sequence[str]
    ignore_row_if: str | None = "all_values_are_missing"

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return the duplicate keys."""
        return repeated_keys(df, self.columns, self.ignore_row_if)


def repeated_keys(
    df: DataFrame,
    columns: Sequence[str],
    ignore_row_if: str | None = "all_values_are_missing",
) -> DataFrame:
    """Return each duplicate key with its row count in ``n_records``.

    ``ignore_row_if`` is "all_values_are_missing", "any_value_is_missing" or None to check every row.
    Nulls in the checked rows are treated as equal.
    """
    counts_df = (
        df.where(should_check_row(columns, ignore_row_if))
        .groupBy(*columns)
        .agg(F.expr("count(*) AS n_records"))
    )
    return counts_df.where("n_records > 1")


def find_duplicates_per_key(df: DataFrame, keys: Sequence[UniqueKey]) -> DataFrame:
    """Return a row with the key's index, ``key_no``, per duplicate value of each key, in one scan and one shuffle."""
    structs = [
        F.struct(*(F.col(name).alias(f"part{i}") for i, name in enumerate(key.columns)))
        for key in keys
    ]
    key_types = [sql_type for _, sql_type in df.select(structs).dtypes]

    def build_entry(key_no: int) -> Column:
        # Array elements must share a schema, so each entry has one field per distinct key type.
        key_type = key_types[key_no]
        fields = (
            structs[key_no] if dtype == key_type else F.lit(None).cast(dtype)
            for dtype in dict.fromkeys(key_types)
        )
        entry = F.struct(
            F.lit(key_no).alias("key_no"),
            *(field.alias(f"slot{i}") for i, field in enumerate(fields)),
        )
        return F.when(
            should_check_row(keys[key_no].columns, keys[key_no].ignore_row_if), entry
        )

    entries_df = df.select(
        F.inline(F.array(*map(build_entry, range(len(keys)))))
    ).where("key_no IS NOT NULL")
    return (
        entries_df.groupBy(entries_df.columns)
        .count()
        .where("count > 1")
        .select("key_no")
    )


def summarize_key(df: DataFrame, key: str) -> DataFrame:
    """Return a single-row summary of ``row_count``, ``null_keys`` and ``repeated_keys``, using one shuffle."""
    counts_df = df.groupBy(F.expr(f"{key} AS key")).count()
    return counts_df.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(IF(key IS NULL, count, 0)), 0) AS null_keys",
        "count_if(key IS NOT NULL AND count > 1) AS repeated_keys",
    )


def unexpected_values(df: DataFrame, column: Expr, values: Sequence[Any]) -> DataFrame:
    """Return each distinct ``value`` in the column that is not in ``values``, including null."""
    observed_df = df.select(to_column(column).alias("value"))
    return observed_df.where(
        ~is_in_values(F.col("value"), values).eqNullSafe(True)
    ).distinct()


def forbidden_values(df: DataFrame, column: Expr, values: Sequence[Any]) -> DataFrame:
    """Return each distinct ``value`` in the column that is one of the forbidden ``values``."""
    return (
        df.select(to_column(column).alias("value"))
        .where(is_in_values(F.col("value"), values))
        .distinct()
    )


def missing_values(df: DataFrame, column: Expr, values: Sequence[Any]) -> DataFrame:
    """Return each non-null ``value`` in ``values`` that is missing from the column.

    Values are compared as strings if either side is a string, and otherwise as the wider of the two types.
    """
    matched_df = df.select(to_column(column).alias("value")).where(
        is_in_values(F.col("value"), values)
    )
    expected = [literal(value) for value in values if value is not None]
    if matched_df.dtypes[0][1] == "string" or any(
        isinstance(value, str) for value in values
    ):
        matched_df, expected = matched_df.select(F.col("value").cast("string")), [
            v.cast("string") for v in expected
        ]
    # The data is already filtered to expected values, so the collected set is bounded by len(values).
    collected_df = matched_df.agg(F.collect_set("value").alias("found"))
    return collected_df.select(
        F.explode(F.array_except(F.array(*expected), "found")).alias("value")
    )


def value_set_differences(
    df: DataFrame, column: Expr, values: Sequence[Any]
) -> DataFrame:
    """Return the union of `unexpected_values` (``in_data`` true) and `missing_values` (``in_data`` false)."""
    missing_df = missing_values(df, column, values)
    extra_df = unexpected_values(df, column, values).select(
        F.col("value").cast(missing_df.schema["value"].dataType)
    )
    return extra_df.withColumn("in_data", F.lit(True)).union(
        missing_df.withColumn("in_data", F.lit(False))
    )


def unexpected_common_value(
    df: DataFrame, column: Expr, values: Sequence[Any], rank: int = 1
) -> DataFrame:
    """Return the ``value`` at the given frequency rank and its ``row_count``, unless it is null or in ``values``."""
    ranked_df = most_frequent(df, column, rank).where(f"value_rank = {rank}")
    return ranked_df.where(~is_in_values(F.col("value"), values)).drop("value_rank")


def inconsistent_casing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ``column_name`` and ``lower_value`` that has multiple case variants, counted in ``spellings``."""
    values_df = (
        unpivot(df.select(*columns), name_column="column_name")
        .where("value IS NOT NULL")
        .distinct()
    )
    grouped = values_df.groupBy("column_name", F.expr("lower(value) AS lower_value"))
    return grouped.agg(F.expr("count(*) AS spellings")).where("spellings > 1")
