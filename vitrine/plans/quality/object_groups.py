"""Table-level and per-department checks on the objects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.checks import groups, rows, value_sets
from vitrine.checks.groups import failing_groups
from vitrine.checks.rows import find_failing_rows
from vitrine.operators.profile import profile_columns
from vitrine.operators.quantiles import exact_quantiles
from vitrine.operators.union import union_all, union_with_source
from vitrine.sources.tables import read_table, read_table_with_inferred_schema

EXPECTED_ROLES = ("Artist", "Maker", "Publisher", "Designer", "Printer", "Engraver")
FORBIDDEN_ROLES = ("", "Sitter", "Unknown")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the objects table, to help choose thresholds for checks."""
    return profile_columns(
        read_table_with_inferred_schema(spark, data_dir, "raw_objects")
    )


def check_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departments whose exact median or quartiles of the begin year are out of bounds."""
    objects = read_table(spark, data_dir, "raw_objects")
    quartiles = exact_quantiles(
        objects,
        "objectbegindate",
        {"q25": 0.25, "median": 0.5, "q75": 0.75},
        ["department"],
    )
    checks = {
        "median": rows.between("median", 1500, 1820),
        "q25": rows.between("q25", min_value=1700),
        "q75": rows.between("q75", max_value=1900),
    }
    return find_failing_rows(quartiles, checks, ["department"], ["observed"])


def check_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departments with too many or too few distinct values, or too many duplicate accession numbers."""
    checks = {
        "equal": groups.distinct_count_equals("repository", 1),
        "greater_than": groups.distinct_count_above("country", 10),
        "less_than": groups.distinct_count_below("classification", 12),
        "between": groups.distinct_count_between("artistdisplayname", 20, 500),
        "proportion": groups.unique_proportion_between(
            "accessionnumber", min_value=0.97
        ),
    }
    return failing_groups(
        read_table(spark, data_dir, "raw_objects"),
        checks,
        ["department"],
        report_as="double",
    )


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the departments in which a column's proportion of non-null values is out of bounds."""
    checks = {
        "constituents": groups.not_null_proportion("constituents", 0.7),
        "measurements": groups.not_null_proportion("measurements", 0.8, 0.9),
        "culture": groups.not_null_proportion("culture", 0.98),
    }
    objects = read_table(spark, data_dir, "raw_objects")
    failures = failing_groups(objects, checks, ["department"], ["not_null_proportion"])
    return failures.withColumnRenamed("check_name", "column_name")


def check_empty_or_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (department, classification) groups that have no tags or a constant country."""
    checks = {
        "at_least_one": groups.at_least_one("tags"),
        "not_constant": groups.not_constant("country"),
    }
    objects = read_table(spark, data_dir, "raw_objects")
    return failing_groups(
        objects, checks, ["department", "classification"], ["row_count"]
    )


def check_distinct_value_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artist roles that are unexpected, missing or forbidden."""
    objects = read_table(spark, data_dir, "raw_objects")
    differences = value_sets.value_set_differences(
        objects, "artistrole", EXPECTED_ROLES
    )
    # The forbidden and expected roles are disjoint, so all four checks can reuse the same set differences.
    checks = {
        "in_set": rows.is_true("NOT in_data"),
        "contains_set": rows.is_true("in_data"),
        "equals_set": rows.is_true("false"),
        "not_accepted": rows.not_in_set("value", FORBIDDEN_ROLES),
    }
    return find_failing_rows(
        differences, checks, differences.columns
    ).withColumnRenamed("value", "checked_value")


def check_most_common_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values at a given frequency rank that aren't among those expected at that rank."""
    objects = read_table(spark, data_dir, "raw_objects")
    violations = {
        "department_1": value_sets.unexpected_common_value(
            objects, "department", ["Works on Paper"]
        ),
        "department_2": value_sets.unexpected_common_value(
            objects, "department", ["Works on Paper"], rank=2
        ),
        "title_3": value_sets.unexpected_common_value(
            objects, "title", ["Print", "Bowl"], rank=3
        ),
        "artist_2": value_sets.unexpected_common_value(
            objects, "artistdisplayname", [""], rank=2
        ),
    }
    return union_with_source(violations, "check_name").toDF(
        "check_name", "checked_value", "value_count"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate accession numbers, and duplicate (accession number, culture) keys per null-handling rule."""
    objects = read_table(spark, data_dir, "raw_objects")
    keys = ["accessionnumber", "culture"]
    # Compute the duplicate composite keys once. Each one fails under every rule that doesn't ignore it.
    ignore_rules = (*rows.IGNORE_RULES, None)
    checks = {
        rule or "combination": rows.is_true(~rows.should_check_row(keys, rule))
        for rule in ignore_rules
    }
    composite_key_failures = find_failing_rows(
        value_sets.repeated_keys(objects, keys, ignore_row_if=None),
        checks,
        [*keys, "n_records"],
    )
    single_key_failures = value_sets.repeated_keys(
        objects, ["accessionnumber"]
    ).selectExpr("'single' AS check_name", "*")
    return union_all([composite_key_failures, single_key_failures])


def check_consistent_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the controlled vocabulary terms that appear with inconsistent casing."""
    objects = read_table(spark, data_dir, "raw_objects")
    return value_sets.inconsistent_casing(
        objects, ["department", "classification", "culture", "medium"]
    )
