"""Streaming jobs over the crawler's response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.checks import rows
from vitrine.functions import json_sql
from vitrine.plans.modelling import nested
from vitrine.sources.responses import REQUEST_ORDER, parse_usable_with_array
from vitrine.sources.tables import BATCH_BYTES, stream_table
from vitrine.sources.warehouse import AppendOnlyTable, Warehouse
from vitrine.streaming import sinks

OBJECT_STATES = "object_states"
MEASUREMENTS = "response_measurements"
FAILING_RESPONSES = "failing_responses"
DAILY_VERDICTS = "daily_response_verdicts"

SLOW_RESPONSE_MS = 1000

_DAILY_STATUS = """
    CASE WHEN failing * 5 > responses THEN 'error' WHEN failing * 10 > responses THEN 'warn' ELSE 'pass' END AS status
"""


def stream_object_upserts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert each object from its latest usable response, treating a later 404 as a soft delete.

    Tombstones stay in the stored table so that an older, late-arriving response can't restore a deleted object.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    records_expr = json_sql.objects(
        "body", dict.fromkeys(("title", "department", "metadataDate"), "STRING")
    )
    # A delete is represented as a null record.
    changes_expr = (
        f"CASE status_code WHEN 200 THEN {records_expr} WHEN 404 THEN array(NULL) END"
    )
    change_stream = (
        stream_table(spark, data_dir, "object_responses", batch_bytes)
        .selectExpr("object_id", *REQUEST_ORDER, f"explode({changes_expr}) AS record")
        .selectExpr(
            "* EXCEPT (record)",
            "record IS NULL AS withdrawn",
            "record.title",
            "record.department",
            "record.metadataDate AS metadata_date",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sinks.upsert_latest(
            warehouse, OBJECT_STATES, batch_df, "object_id", REQUEST_ORDER
        )

    sinks.process_available_batches(
        change_stream, warehouse, OBJECT_STATES, write_batch
    )
    return (
        warehouse.read(OBJECT_STATES)
        .where("NOT withdrawn")
        .drop("requested_at", "withdrawn")
    )


def stream_measurements(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the depth, height and width of every measured element in each usable response to a table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    output_table = AppendOnlyTable(warehouse, MEASUREMENTS)
    measured_expr = f"filter({nested.cast_sizes_to_double('elements')}, element -> {nested.has_measurements('element')})"
    responses = stream_table(spark, data_dir, "object_responses", batch_bytes)
    element_stream = (
        parse_usable_with_array(responses, "measurements", nested.RAW_ELEMENT_SCHEMA)
        .selectExpr("response_id", "object_id", f"explode({measured_expr}) AS element")
        .selectExpr(
            "*",
            "element.elementName AS element_name",
            "element.elementDescription AS element_description",
        )
    )

    # A response never spans batches, so aggregating per batch is enough and no streaming state is needed.
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            "response_id", "object_id", "element_name", "element_description"
        )
        output_table.add(
            batch_id, grouped.agg(*map(F.expr, nested.size_aggregates("element")))
        )

    sinks.process_available_batches(
        element_stream, warehouse, MEASUREMENTS, write_batch
    )
    return output_table.read()


def stream_response_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate incoming responses, quarantine failures and maintain a daily data quality status.

    A day's status is ``warn`` when its failure rate exceeds 10%, and ``error`` when it exceeds 20%.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    checks = {
        "bad_status": rows.in_set("status_code", [200]),
        "bad_body": rows.is_true(json_sql.is_object("body")).where("status_code = 200"),
        "slow": rows.between("elapsed_ms", max_value=SLOW_RESPONSE_MS),
    }
    checked_stream = (
        stream_table(spark, data_dir, "object_responses", batch_bytes)
        .withColumns(
            {name: check.violated.eqNullSafe(True) for name, check in checks.items()}
        )
        .selectExpr("*", f"{' OR '.join(checks)} AS failing")
        .withColumn("body", F.expr("IF(failing, body, NULL)"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch feeds two tables, so cache it to avoid parsing the bodies twice.
        cached_df = batch_df.persist()
        try:
            AppendOnlyTable(warehouse, FAILING_RESPONSES).add(
                batch_id, cached_df.where("failing").drop("failing")
            )
            counts = cached_df.selectExpr(
                "DATE(requested_at) AS request_day",
                "1 AS responses",
                *(f"INT({flag}) AS {flag}" for flag in [*checks, "failing"]),
            )
            sinks.merge_totals_idempotently(
                warehouse,
                DAILY_VERDICTS,
                counts,
                ["request_day"],
                batch_id,
                derived=[_DAILY_STATUS],
            )
        finally:
            cached_df.unpersist()

    sinks.process_available_batches(
        checked_stream, warehouse, DAILY_VERDICTS, write_batch
    )
    return warehouse.read(DAILY_VERDICTS).drop(sinks.LAST_BATCH)
