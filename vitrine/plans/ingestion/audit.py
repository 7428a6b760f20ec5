"""Ingestion audits: quarantine invalid responses and detect JSON keys missing from the objects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import json_sql
from vitrine.operators.joins import lookup_join
from vitrine.sources.responses import REJECTION_REASON
from vitrine.sources.tables import read_table, read_table_with_inferred_schema
from vitrine.sources.warehouse import Warehouse

ACCEPTED = "accepted_responses"
QUARANTINED = "quarantined_responses"


def quarantine_failed_responses(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the response log into accepted and quarantined tables, and return the quarantined rows with their reason.

    A failure is marked ``recovered`` if a later request for the same object returned a valid response.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    responses = read_table(spark, data_dir, "object_responses")
    validated = responses.selectExpr("*", f"{REJECTION_REASON} AS reason")
    accepted, quarantined = warehouse.replace_routed(
        validated.selectExpr(
            "*", f"IF(reason IS NULL, '{ACCEPTED}', '{QUARANTINED}') AS destination"
        ),
        "destination",
        {ACCEPTED: responses.columns, QUARANTINED: validated.columns},
    )
    last_successes = accepted.groupBy("object_id").agg(
        F.expr("max(requested_at) AS last_success")
    )
    return lookup_join(quarantined, last_successes, "object_id").selectExpr(
        "response_id",
        "object_id",
        "status_code",
        "reason",
        "(last_success > requested_at) IS TRUE AS recovered",
    )


def response_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-level keys of valid response bodies by JSON type, to detect schema drift in the API.

    ``is_known`` is true if the objects table has a column for the key.
    """
    known_cols = [
        name.lower()
        for name in read_table_with_inferred_schema(
            spark, data_dir, "raw_objects"
        ).columns
    ]
    return (
        read_table(spark, data_dir, "object_responses")
        .where("status_code = 200")
        .selectExpr(
            "requested_at", f"explode({json_sql.entries('body')}) AS (json_key, value)"
        )
        .selectExpr(
            "requested_at", "json_key", f"{json_sql.type_of('value')} AS json_type"
        )
        .groupBy("json_key", "json_type")
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("min(requested_at) AS first_seen"),
            F.expr("max(requested_at) AS last_seen"),
        )
        .withColumn("is_known", F.lower("json_key").isin(known_cols))
    )
