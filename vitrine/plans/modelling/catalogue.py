"""Tables that combine objects with their nested arrays and related records.

Each child table is reduced to one row per object before it is joined, to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json_sql
from vitrine.operators.dedupe import keep_latest
from vitrine.operators.union import union_all
from vitrine.plans.modelling import nested
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

CATALOGUE = "object_catalogue"


def object_tags_and_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten subject tags and additional images into one child table, with each entry's first position."""
    objects = _read_objects_with_id(spark, data_dir)

    def explode_entries(kind: str, array_sql: str) -> DataFrame:
        exploded = objects.selectExpr(
            "object_id",
            f"'{kind}' AS entry_kind",
            f"posexplode({array_sql}) AS (place, value)",
        )
        return exploded.selectExpr(
            "* EXCEPT (value)", f"{json_sql.strict_cast('value', 'STRING')} AS entry"
        )

    tags = explode_entries(
        "tag", json_sql.elements("tags", "STRUCT<term: VARIANT>") + ".term"
    )
    entries = tags.union(
        explode_entries("image", json_sql.elements("additionalimages"))
    ).where("entry <> ''")
    return entries.groupBy("object_id", "entry_kind", "entry").agg(
        F.expr("min(place) + 1 AS first_position")
    )


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object counts, distinct constituent count and maximum object height for each department."""
    # Explode each object into one row per constituent, plus a row with a null constituent_id for the object itself.
    objects_and_constituents = (
        _read_objects_with_id(spark, data_dir)
        .selectExpr(
            "*", f"{nested.max_size(nested.MEASURED_ELEMENTS, 'Height')} AS height"
        )
        .selectExpr(
            "*",
            f"explode(concat(array(NULL), {_coalesce_to_empty_array(nested.CONSTITUENT_IDS)})) AS constituent_id",
        )
        .groupBy(
            "department",
            "constituent_id",
            F.expr("IF(constituent_id IS NULL, object_id, NULL) AS object_id"),
        )
        .agg(
            F.expr("bool_or(ispublicdomain) AS is_public"),
            F.expr("max(height) AS height"),
        )
    )
    departments = read_table(spark, data_dir, "raw_departments").selectExpr(
        "departmentname AS department", "departmentid"
    )
    return (
        union_all([objects_and_constituents, departments])
        .where("department IS NOT NULL")
        .groupBy("department")
        .agg(
            F.expr("min(departmentid) AS department_id"),
            F.expr("count(object_id) AS object_count"),
            F.expr("count(object_id) FILTER (WHERE is_public) AS public_objects"),
            F.expr("count(constituent_id) AS constituent_count"),
            F.expr("max(height) AS max_height"),
        )
    )


def object_catalogue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one wide row per object: constituent and tag counts, dimensions, current gallery and web traffic."""
    warehouse = warehouse or Warehouse.scratch(spark)
    open_placements = read_table(spark, data_dir, "gallery_placements").where(
        "valid_to IS NULL AND valid_from IS NOT NULL"
    )
    current_placements = keep_latest(
        open_placements, ["object_id"], ["valid_from", "placement_id"]
    )
    traffic = (
        read_table(spark, data_dir, "page_hits")
        .groupBy("object_id")
        .agg(
            F.expr("count(DISTINCT hit_id) AS hits"),
            F.expr("count(DISTINCT visitor_id) AS visitors"),
        )
    )
    catalogue = (
        _aggregate_nested_fields(_read_objects_with_id(spark, data_dir))
        .join(
            current_placements.selectExpr(
                "object_id", "gallery_number AS current_gallery"
            ),
            "object_id",
            "left",
        )
        .join(traffic, "object_id", "left")
    )
    return warehouse.replace(CATALOGUE, catalogue.fillna(0, ["hits", "visitors"]))


def _aggregate_nested_fields(objects: DataFrame) -> DataFrame:
    """Return each object's distinct constituent and tag counts and maximum height and width, across all its rows."""
    children_sql = f"""concat(
        transform({_coalesce_to_empty_array(nested.CONSTITUENT_IDS)}, id -> (false AS is_tag, id AS child)),
        transform({_coalesce_to_empty_array(nested.TAG_TERMS)}, term -> (true AS is_tag, term AS child)))"""
    size_exprs = [
        f"{nested.max_size('elements', dimension)} AS {dimension}"
        for dimension in ("Height", "Width")
    ]
    return (
        objects.selectExpr("*", f"{nested.MEASURED_ELEMENTS} AS elements")
        .selectExpr("*", *size_exprs)
        .selectExpr("*", f"inline_outer({children_sql})")
        .groupBy("object_id", "is_tag", "child")
        .agg(F.expr("max(Height) AS height"), F.expr("max(Width) AS width"))
        .groupBy("object_id")
        .agg(
            F.expr("count(child) FILTER (WHERE NOT is_tag) AS constituent_count"),
            F.expr("count(child) FILTER (WHERE is_tag) AS tag_count"),
            F.expr("max(height) AS max_height"),
            F.expr("max(width) AS max_width"),
        )
    )


def _read_objects_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = read_table(spark, data_dir, "raw_objects")
    return objects.where("objectid IS NOT NULL").withColumnRenamed(
        "objectid", "object_id"
    )


def _coalesce_to_empty_array(array_sql: str) -> str:
    return f"coalesce({array_sql}, array())"
