"""Object versioning: the change history across responses, and the current version of each object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions.periods import parse_utc_timestamp
from vitrine.operators.dedupe import deduplicate
from vitrine.operators.history import build_version_history
from vitrine.session import materialize
from vitrine.sources.responses import REQUEST_ORDER, parse_usable_responses
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

HISTORY = "object_history"

# Maps each tracked column to its JSON key in the response body.
TRACKED_COLUMNS = {
    "title": "title",
    "department": "department",
    "classification": "classification",
    "gallery_number": "GalleryNumber",
}


def object_change_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each object's title, department, classification and gallery."""
    warehouse = warehouse or Warehouse.scratch(spark)
    responses = parse_usable_responses(
        read_table(spark, data_dir, "object_responses"), **TRACKED_COLUMNS
    )
    observations = materialize(
        responses.select("object_id", *REQUEST_ORDER, *TRACKED_COLUMNS)
    )
    versions = build_version_history(
        observations, "object_id", "requested_at", "response_id", list(TRACKED_COLUMNS)
    )
    return warehouse.replace(
        HISTORY, versions.withColumnRenamed("observations", "responses")
    )


def current_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw objects to their most recently edited version, for consumers that need unique ids.

    Rows without a valid edit time are treated as the oldest. Ties are broken by the remaining columns,
    so the result is deterministic.
    """
    objects = read_table(spark, data_dir, "raw_objects").where("objectid IS NOT NULL")
    versions = objects.withColumn("edited_at", parse_utc_timestamp("metadatadate"))
    return deduplicate(
        versions,
        ["objectid"],
        [f"{name} DESC NULLS LAST" for name in ("edited_at", *objects.columns)],
    )
