"""Data quality checks on the gallery placements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.checks import cross_table, groups, ordering
from vitrine.checks.groups import failing_groups
from vitrine.checks.rows import find_failing_rows
from vitrine.operators.neighbours import nulls_last, with_neighbour
from vitrine.operators.union import union_all, union_relations
from vitrine.session import materialize
from vitrine.sources.tables import read_table

# Sentinel end date for placements that are still active (null valid_to).
OPEN_END = "DATE '2099-01-01'"


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the number of placements and of open placements per object, and the table's total row count."""
    placements = read_table(spark, data_dir, "gallery_placements")
    object_checks = {
        "between": groups.row_count_between(2, 8),
        "equal": groups.aggregate_between(
            "nullif(count_if(valid_to IS NULL), 0)", 1, 1
        ),
    }
    table_checks = {"whole_table": groups.row_count_between(0, 100_000, strictly=True)}
    object_failures = failing_groups(
        placements, object_checks, ["object_id"], ["row_count"]
    )
    return union_all(
        [
            object_failures,
            failing_groups(placements, table_checks, report=["row_count"]),
        ]
    )


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placements whose date range is empty or conflicts with the object's next one, per ``gaps`` policy."""
    ranges = read_table(spark, data_dir, "gallery_placements").selectExpr(
        "placement_id",
        "object_id",
        "valid_from AS lower_bound",
        f"coalesce(valid_to, {OPEN_END}) AS upper_bound",
    )
    with_next = with_neighbour(
        ranges,
        "next",
        [*nulls_last("lower_bound"), "upper_bound", "placement_id"],
        ["object_id"],
    )
    checks = {
        "allowed": ordering.keeps_clear("lower_bound", "upper_bound", "allowed"),
        "not_allowed": ordering.keeps_clear(
            "lower_bound", "upper_bound", "not_allowed", zero_length_allowed=True
        ),
        "required": ordering.keeps_clear("lower_bound", "upper_bound", "required"),
    }
    return find_failing_rows(
        with_next, checks, ranges.columns, ["next_lower_bound"]
    ).withColumnRenamed("check_name", "gaps")


def check_sequential_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in each object's placement sequence numbers, and gaps in the page hit dates."""
    placements = read_table(spark, data_dir, "gallery_placements")
    hit_days = materialize(
        read_table(spark, data_dir, "page_hits")
        .selectExpr("DATE(hit_at) AS hit_day")
        .distinct()
    )
    violations = {
        "sequence_no": ordering.out_of_sequence(
            placements, "sequence_no", group_by=["object_id"]
        ),
        "hit_day": ordering.out_of_sequence(hit_days, "hit_day", unit="day"),
    }
    column_types = {"value": "string", "previous_value": "string"}
    all_violations = union_relations(
        violations, column_types=column_types, source_column="check_name"
    )
    return all_violations.withColumnRenamed("value", "checked_value")


def check_gallery_agreement(
    spark: SparkSession, data_dir: str, load_date: dt.date = dt.date(2024, 3, 1)
) -> DataFrame:
    """Find gallery mismatches between the objects table and the placements as of the load date.

    Returns each (object, gallery) pair that exists in only one of the tables, with that table's name in ``only_in``.
    """
    day = F.lit(load_date)
    on_view = read_table(spark, data_dir, "raw_objects").where(
        "objectid IS NOT NULL AND gallerynumber <> ''"
    )
    object_galleries = on_view.selectExpr(
        "objectid AS object_id", "gallerynumber AS gallery_number"
    )
    is_active = (F.col("valid_from") <= day) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > day)
    )
    active_placements = read_table(spark, data_dir, "gallery_placements").where(
        is_active
    )
    return cross_table.row_differences(object_galleries, active_placements).selectExpr(
        "object_id",
        "gallery_number",
        "IF(which_diff = 'a_minus_b', 'raw_objects', 'gallery_placements') AS only_in",
    )
