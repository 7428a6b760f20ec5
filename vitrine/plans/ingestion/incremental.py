"""Incremental loading of changed objects, using ``metadatadate`` as the edit timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.expressions import literal
from vitrine.functions.periods import parse_utc_timestamp
from vitrine.operators.dedupe import keep_latest
from vitrine.operators.joins import anti_join_keys
from vitrine.operators.values import scalar_subquery
from vitrine.plans.ingestion.load import OBJECTS
from vitrine.sources.merging import replace_rows_by_key, write_bucketed_table
from vitrine.sources.responses import (
    parse_objects,
    filter_requested_since,
    with_edit_time,
)
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import Warehouse

CHANGES = "object_changes"

_EPOCH = dt.datetime(1970, 1, 1)


def upsert_objects(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Upsert newer edits from the response log into the objects table, and return each row with its ``action``.

    The table is initialised from raw_objects if it doesn't exist. An object is "updated" if its latest edit in
    the log is newer than all its stored rows, or "inserted" if it is new; all other rows are "kept".
    If ``since`` is set, responses requested before it are skipped. Reprocessing a response is idempotent.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(OBJECTS):
        write_bucketed_table(
            warehouse, OBJECTS, read_table(spark, data_dir, "raw_objects"), "objectid"
        )
    existing = warehouse.read(OBJECTS)
    responses = filter_requested_since(
        read_table(spark, data_dir, "object_responses"), since
    )
    changes = warehouse.replace(CHANGES, find_updated_objects(existing, responses))
    replace_rows_by_key(
        warehouse, OBJECTS, changes.select("objectid"), changes.drop("action")
    )
    cols = (
        "objectid",
        "action",
        "title",
        "department",
        "gallerynumber",
        "metadatadate",
    )
    unchanged = anti_join_keys(
        existing.withColumn("action", F.lit("kept")).select(*cols),
        changes.select("objectid"),
    )
    return unchanged.union(changes.select(*cols))


def find_updated_objects(objects: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the objects in ``responses`` that are new or edited later than in ``objects``, each with an ``action``."""
    candidates = with_edit_time(responses).select(
        "object_id", "edited_at", "response_id", "body"
    )
    latest_responses = keep_latest(
        candidates, ["object_id"], ["edited_at", "response_id"]
    )
    stored_edits = objects.groupBy("objectid").agg(
        F.max(parse_utc_timestamp("metadatadate")).alias("stored_edit")
    )
    changes = (
        latest_responses.join(stored_edits, F.expr("object_id = objectid"), "left")
        .where("stored_edit IS NULL OR edited_at > stored_edit")
        .selectExpr(
            "IF(objectid IS NULL, 'inserted', 'updated') AS action", "object_id", "body"
        )
    )
    return (
        parse_objects(changes, keep=["action", "object_id"])
        .drop("objectid")
        .withColumnRenamed("object_id", "objectid")
    )


def objects_changed_since_watermark(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Return the raw objects edited after the watermark, which is the latest edit timestamp in production.

    Production timestamps after ``as_of`` are invalid and would mask every change, so the watermark ignores them.
    """

    def read_edits(table: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            "objectid", parse_utc_timestamp("metadatadate").alias("edited_at")
        )

    edited_at = F.col("edited_at")
    watermark = read_edits("prod_objects").agg(
        F.max(F.when(edited_at <= literal(as_of), edited_at))
    )
    return (
        read_edits("raw_objects")
        .withColumn("watermark", scalar_subquery(watermark, _EPOCH))
        .where("edited_at > watermark")
    )
