"""Reconciliation checks of the current load against production and the service's id listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.checks import cross_table, layout, rows
from vitrine.checks.cross_table import Comparison
from vitrine.operators.joins import lookup_join
from vitrine.operators.union import union_all, union_with_source
from vitrine.sources.tables import read_table, read_table_with_inferred_schema


def check_table_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows that exist only in the current load (a) or only in production (b)."""
    compare_columns = [
        "objectid",
        "accessionnumber",
        "department",
        "title",
        "objectenddate",
        "classification",
    ]
    return cross_table.row_differences(
        *_read_both_loads(spark, data_dir), compare_columns
    )


def check_row_counts_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the loads' row counts per department. ``row_count_delta`` is 0 where production has fewer rows."""
    current, production = _read_both_loads(spark, data_dir)
    return cross_table.compare_row_counts(
        production, current, ["department"]
    ).selectExpr(
        "department",
        "CASE WHEN row_count IS NULL THEN 'raw' WHEN other_row_count IS NULL THEN 'prod' ELSE 'both' END AS found_in",
        "other_row_count AS raw_rows",
        "row_count AS prod_rows",
        "diff_count",
        "row_count_delta",
    )


def check_aggregates_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departments whose counts and sums differ between the loads by more than a tolerance."""
    comparisons = {
        "row_count": Comparison("count(*)"),
        "row_count_factor": Comparison("count(*)", factor=1.0625, tolerance_share=0.02),
        "distinct_ids": Comparison("count(DISTINCT objectid)", tolerance=2),
        "end_year_sum": Comparison(
            "sum(CAST(objectenddate AS DECIMAL(20)))", tolerance_share=0.05
        ),
    }
    current, production = (
        df.where("department IS NOT NULL") for df in _read_both_loads(spark, data_dir)
    )
    differences = cross_table.differing_aggregates(
        current, production, comparisons, ["department"]
    )
    return differences.withColumnsRenamed(
        {"value": "raw_value", "other_value": "prod_value"}
    )


def check_cardinality_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the object ids whose row counts differ between the current load and the service's listing."""
    objects = read_table(spark, data_dir, "raw_objects")
    listing = read_table(spark, data_dir, "object_listing")
    return cross_table.cardinality_differences(
        objects, "objectid", listing, "object_id"
    ).selectExpr(
        "IF(side = 'a', 'raw_objects', 'object_listing') AS source_table",
        "value AS object_id",
        "num_rows",
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hits on unknown objects, kiosk hits on objects not on view, and open placements of unlisted objects."""
    objects = read_table(spark, data_dir, "raw_objects")
    listing = read_table(spark, data_dir, "object_listing")
    hits = read_table(spark, data_dir, "page_hits").selectExpr(
        "hit_id AS child_id", "object_id", "platform"
    )
    known_objects = objects.groupBy(F.col("objectid").alias("object_id")).agg(
        F.expr("any((gallerynumber <> '') IS TRUE) AS on_view")
    )
    hit_checks = {
        "hit_object": rows.not_null("on_view"),
        "kiosk_on_view": rows.is_true("on_view IS TRUE").where("platform = 'kiosk'"),
    }
    enriched_hits = lookup_join(
        hits.where("object_id IS NOT NULL"), known_objects, "object_id"
    )
    placements = read_table(spark, data_dir, "gallery_placements")
    open_placements = placements.where("valid_to IS NULL").selectExpr(
        "placement_id AS child_id", "object_id"
    )
    unlisted = cross_table.orphans(
        open_placements, "object_id", listing, "object_id"
    ).selectExpr("'placement_listed'", "*")
    return rows.find_failing_rows(
        enriched_hits, hit_checks, keep=["child_id", "object_id"]
    ).union(unlisted)


def check_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check production's column names, order, count and types against expectations and the current load."""
    current, production = (
        read_table_with_inferred_schema(spark, data_dir, name)
        for name in ("raw_objects", "prod_objects")
    )
    positions = {"objectID": 1, "title": 2, "curator": None}
    violations = {
        "exists": union_all(
            layout.misplaced_column(production, *expected)
            for expected in positions.items()
        ),
        "count_equal": layout.wrong_column_count(production, 15, 15),
        "count_between": layout.wrong_column_count(production, 20, 60),
        "count_equal_other": layout.unequal_column_counts(production, current),
        "contains": layout.missing_columns(
            production, ["objectid", "tags", "constituents"]
        ),
        "not_contains": layout.forbidden_columns(production, ["isonview", "password"]),
        "match_set": layout.column_set_differences(production, current.columns),
        "match_order": layout.column_order_differences(production, current.columns),
        "of_type": layout.mistyped_columns(production, ["accessionyear"], ["string"]),
        "in_type_list": layout.mistyped_columns(
            production, ["objectid", "ishighlight"], ["int", "bigint"]
        ),
    }
    return union_with_source(violations, "check_name").select(
        "check_name", "column_name"
    )


def _read_both_loads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "raw_objects"), read_table(
        spark, data_dir, "prod_objects"
    )
