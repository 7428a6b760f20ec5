"""Publish only the objects that pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.checks import rows
from vitrine.checks.value_sets import repeated_keys
from vitrine.operators.joins import lookup_join
from vitrine.session import materialize
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

PUBLISHED = "published_objects"
QUARANTINED = "quarantined_objects"


def validated_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish valid objects and quarantine the rest. Return each row's destination and rule violations."""
    warehouse = warehouse or Warehouse.scratch(spark)
    objects = read_table(spark, data_dir, "raw_objects")
    validated = with_rule_violations(
        objects, read_table(spark, data_dir, "raw_departments")
    )
    published, quarantined = warehouse.replace_routed(
        validated.selectExpr(
            "*", f"IF(broken_rules = '', '{PUBLISHED}', '{QUARANTINED}') AS destination"
        ),
        "destination",
        {PUBLISHED: objects.columns, QUARANTINED: validated.columns},
    )
    passed = published.selectExpr(
        "objectid",
        "accessionnumber",
        "'published' AS destination",
        "'' AS broken_rules",
    )
    return passed.union(
        quarantined.selectExpr(
            "objectid", "accessionnumber", "'quarantined'", "broken_rules"
        )
    )


def with_rule_violations(objects: DataFrame, departments: DataFrame) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of the publishing rules that each row violates."""
    known_departments = departments.selectExpr(
        "departmentname AS department", "true AS is_known"
    ).distinct()
    # Materialize the duplicate ids so Spark knows their size and, if it is small, avoids shuffling the wide rows.
    duplicate_ids = materialize(repeated_keys(objects, ["objectid"]))
    enriched = lookup_join(objects, duplicate_ids, "objectid")
    enriched = lookup_join(
        enriched, known_departments, "department", sample_from=objects
    )
    rules = {
        "id_null": rows.not_null("objectid"),
        "id_repeated": rows.is_null("n_records"),
        "title_blank": rows.not_empty("coalesce(title, '')"),
        "years_reversed": rows.pair_greater(
            "objectenddate", "objectbegindate", or_equal=True
        ),
        "department_unknown": rows.not_null("is_known").where("department IS NOT NULL"),
    }
    violations = F.concat_ws(
        ",", *(F.when(rule.violated, name) for name, rule in rules.items())
    )
    return enriched.withColumn("broken_rules", violations).selectExpr(
        *objects.columns, "broken_rules"
    )
