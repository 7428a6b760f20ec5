"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.expressions import quote_name
from vitrine.operators.values import create_literal_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, empty string and exact distinct counts, and min/max string length.

    The table is scanned once, and value counts are partially aggregated before the shuffle.
    """
    casts = ", ".join(f"CAST({quote_name(name)} AS STRING)" for name in df.columns)
    value_counts = (
        df.selectExpr(f"posexplode(array({casts})) AS (position, text)")
        .groupBy("position", "text")
        .count()
    )
    stats = value_counts.groupBy(F.expr("position + 1 AS column_index")).agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(text IS NULL, count, 0)) AS null_count"),
        F.expr("sum(IF(text = '', count, 0)) AS empty_count"),
        F.expr("count(text) AS distinct_count"),
        F.expr("min(length(text)) AS min_length"),
        F.expr("max(length(text)) AS max_length"),
    )
    columns = create_literal_df(
        df.sparkSession,
        enumerate(df.columns, 1),
        "column_index INT, column_name STRING",
    )
    # One stats row per column, so safe to broadcast. The left join still reports the columns of an empty table.
    return columns.join(F.broadcast(stats), "column_index", "left").selectExpr(
        "column_name",
        "column_index",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("null_count", "empty_count", "distinct_count")
        ),
        "min_length",
        "max_length",
        "(row_count - null_count) / row_count AS not_null_proportion",
    )
