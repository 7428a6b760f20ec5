"""Streaming jobs over the page hit feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.functions import periods
from vitrine.sources.tables import BATCH_BYTES, stream_table
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming import sinks

COUNTED_HITS = "counted_hits"
DAILY_HITS = "daily_hits"

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def stream_daily_hits(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain deduplicated daily hit and byte totals per platform, plus a count of hits over a day late.

    Hits received before their event time indicate clock skew and are dropped. There is no watermark: a late hit
    still counts toward its event date, and duplicates are detected however late they arrive.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    hit_stream = (
        stream_table(spark, data_dir, "page_hits", batch_bytes)
        .withColumn("received_at", periods.from_epoch("received_ms", "milliseconds"))
        .where("received_at >= hit_at")
        .selectExpr(
            "hit_id",
            "DATE(received_at) AS received_on",
            "DATE(hit_at) AS hit_day",
            "platform",
            f"received_at > hit_at + {LATENESS_THRESHOLD} AS is_late",
            "total_bytes",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_hits = sinks.first_seen(
            warehouse, COUNTED_HITS, batch_df, "hit_id", "received_on", batch_id
        )
        metrics = new_hits.selectExpr(
            "hit_day",
            "platform",
            "1 AS hits",
            "INT(is_late) AS late_hits",
            "total_bytes",
        )
        sinks.merge_totals_idempotently(
            warehouse, DAILY_HITS, metrics, ["hit_day", "platform"], batch_id
        )

    sinks.process_available_batches(hit_stream, warehouse, DAILY_HITS, write_batch)
    return warehouse.read(DAILY_HITS).drop(sinks.LAST_BATCH)
