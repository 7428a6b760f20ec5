"""Schema evolution: add columns to the objects table when the API starts returning new fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json_sql
from vitrine.functions.expressions import quote_name
from vitrine.operators.joins import lookup_join
from vitrine.operators.values import create_literal_df
from vitrine.plans.ingestion.load import OBJECTS
from vitrine.session import materialize
from vitrine.sources.responses import latest_bodies
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

# Supported types for new columns, narrowest first, each mapped to the report column that holds its values.
_VALUE_COLUMNS = {
    "boolean": "flag_value",
    "bigint": "integer_value",
    "double": "number_value",
    "string": "text_value",
}

_NARROWEST_TYPE = """
    CASE
        WHEN every(kind = 'boolean') THEN 'boolean'
        WHEN every(kind = 'integer') THEN 'bigint'
        WHEN every(kind IN ('integer', 'number')) THEN 'double'
        ELSE 'string'
    END"""


def evolve_objects_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add a typed column to the objects table for each new key in its objects' latest responses; return the values.

    The table is initialised from raw_objects if it doesn't exist. A key is new if its lowercase name is not a
    raw_objects column. Each column gets the narrowest type that fits all its values. A rerun repopulates these columns.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = read_table(spark, data_dir, "raw_objects")
    objects = (
        warehouse.read(OBJECTS)
        if warehouse.exists(OBJECTS)
        else warehouse.replace(OBJECTS, raw)
    )
    bodies = latest_bodies(
        read_table(spark, data_dir, "object_responses")
    ).withColumnRenamed("object_id", "objectid")
    matched_bodies = bodies.join(objects.select("objectid").distinct(), "objectid")
    new_fields = materialize(_extract_unknown_fields(matched_bodies, raw.columns))
    if types := _infer_column_types(new_fields):
        new_cols = (
            F.col("fields")[name]["text"].cast(sql_type).alias(name)
            for name, sql_type in types.items()
        )
        typed = new_fields.select("objectid", F.struct(*new_cols).alias("added"))
        retained_cols = F.struct(
            *(quote_name(name) for name in objects.columns if name not in types)
        ).alias("kept")
        evolved = lookup_join(
            objects.select("objectid", retained_cols), typed, "objectid"
        ).select("kept.*", "added.*")
        objects = warehouse.replace(OBJECTS, evolved)
    return _unpivot_values(
        objects,
        {
            name: sql_type
            for name, sql_type in objects.dtypes
            if name not in raw.columns
        },
    )


def _extract_unknown_fields(bodies: DataFrame, known_cols: list[str]) -> DataFrame:
    """For each body with keys not in ``known_cols``, map those keys (lowercased) to their ``kind`` and ``text``."""

    def is_new(key: Column) -> Column:
        return ~F.lower(key).isin(known_cols)

    # Check the keys first: it is far cheaper than parsing all values, and only a few bodies have new keys.
    members = F.when(
        F.exists(F.json_object_keys("body"), is_new), F.expr(json_sql.members("body"))
    )
    exploded = bodies.select(
        "objectid", F.posexplode_outer(members).alias("place", "member")
    )
    new_fields = exploded.where(is_new(F.col("member.key"))).withColumn(
        "name", F.lower("member.key")
    )
    deduplicated = new_fields.groupBy("objectid", "name").agg(
        F.expr("max_by(member, place) AS member")
    )
    return deduplicated.groupBy("objectid").agg(
        F.expr(
            "map_from_entries(collect_list((name, (member.kind AS kind, member.text AS text)))) AS fields"
        )
    )


def _infer_column_types(fields: DataFrame) -> dict[str, str]:
    """Return the narrowest SQL type for each new column, keyed by column name."""
    json_types = fields.select(F.explode("fields")).selectExpr(
        "key", "nullif(value.kind, 'null') AS kind"
    )
    return dict(
        sorted(json_types.groupBy("key").agg(F.expr(_NARROWEST_TYPE)).collect())
    )


def _unpivot_values(objects: DataFrame, types: dict[str, str]) -> DataFrame:
    """Unpivot the given columns into one row per input row and column."""
    if not types:
        value_cols_ddl = ", ".join(
            f"{name} {sql_type}" for sql_type, name in _VALUE_COLUMNS.items()
        )
        schema = (
            f"objectid BIGINT, column_name STRING, column_type STRING, {value_cols_ddl}"
        )
        return create_literal_df(objects.sparkSession, [], schema)

    def build_value_struct(name: str) -> Column:
        value_cols = (
            (F.col(quote_name(name)) if sql_type == types[name] else F.lit(None))
            .cast(sql_type)
            .alias(output_col)
            for sql_type, output_col in _VALUE_COLUMNS.items()
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(types[name]).alias("column_type"),
            *value_cols,
        )

    return objects.select(
        "objectid", F.inline(F.array(*map(build_value_struct, types)))
    )
