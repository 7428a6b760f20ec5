"""Register tables and views in the Spark catalog, and look them up by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.functions.expressions import quote_name, quote_text
from vitrine.sources import locations


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_name(schema)} LOCATION {quote_text(location)}"
    )


def publish_table(
    spark: SparkSession, schema: str, name: str, location: str, columns: StructType
) -> str:
    """Register an external table over Parquet files and return its qualified name.

    If the table exists with the same columns, readers switch to the new files atomically.
    """
    # The catalog would treat a missing path as an empty table, and resolve a relative one against the schema location.
    if not locations.exists(spark, location):
        raise FileNotFoundError(location)
    table = _qualified_name(schema, name)
    location = locations.full_uri(spark, location)
    table_type = _get_table_type(spark, table)
    if (
        table_type == "EXTERNAL"
        and spark.table(table).schema.simpleString() == columns.simpleString()
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_text(location)}")
    else:
        _drop_catalog_entry(spark, table, table_type)
        columns_ddl = ", ".join(
            f"{quote_name(field.name)} {field.dataType.simpleString()}"
            for field in columns
        )
        spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet LOCATION {quote_text(location)}"
        )
    return table


def publish_view(spark: SparkSession, schema: str, name: str, query: str) -> str:
    """Create or replace a view and return its qualified name."""
    view = _qualified_name(schema, name)
    table_type = _get_table_type(spark, view)
    if table_type != "VIEW":
        _drop_catalog_entry(spark, view, table_type)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return view


def tables_by_pattern(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the tables and views whose names match case-insensitive LIKE patterns, keyed by ``schema.table``."""
    schemas = (
        spark.sql("SHOW SCHEMAS")
        .toDF("name")
        .where(F.col("name").ilike(schema_pattern))
    )
    is_match = (
        ~F.col("isTemporary")
        & F.col("tableName").ilike(table_pattern)
        & ~F.col("tableName").ilike(exclude)
    )
    names = [
        (schema, row.tableName)
        for (schema,) in schemas.collect()
        for row in spark.sql(f"SHOW TABLES IN {quote_name(schema)}")
        .where(is_match)
        .collect()
    ]
    return {
        f"{schema}.{name}": spark.table(_qualified_name(schema, name))
        for schema, name in sorted(names)
    }


def tables_by_prefix(
    spark: SparkSession, schema_pattern: str, prefix: str, exclude: str = ""
) -> dict[str, DataFrame]:
    """Return the tables and views whose names start with ``prefix``. See `tables_by_pattern`."""
    return tables_by_pattern(spark, schema_pattern, f"{prefix}%", exclude)


def _qualified_name(schema: str, name: str) -> str:
    return f"{quote_name(schema)}.{quote_name(name)}"


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _drop_catalog_entry(spark: SparkSession, name: str, table_type: str | None) -> None:
    """Drop a view or external table, keeping any files. Raise for a managed table, as dropping it deletes its data."""
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    elif table_type == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    elif table_type is not None:
        raise RuntimeError(
            f"{name} is a managed table; drop or rename it before publishing under its name"
        )
