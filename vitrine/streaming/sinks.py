"""Exactly-once streaming sinks for warehouse tables.

On restart, Spark replays the in-flight batch with the same batch id and rows. Every sink here is idempotent,
as is `AppendOnlyTable.add`, so replaying a batch doesn't change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.dedupe import keep_latest
from vitrine.session import materialize
from vitrine.sources import locations
from vitrine.sources.merging import replace_rows_by_key, write_bucketed_table
from vitrine.sources.warehouse import Warehouse

# Sentinel id for the empty batch that creates a stream's tables before any file has arrived.
NO_BATCH = -1

LAST_BATCH = "last_batch"


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch`` with each uncommitted micro-batch and its id, checkpointing under ``name``."""
    checkpoint_dir = f"{warehouse.root}/_streams/{name}"
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start(checkpointLocation=checkpoint_dir)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not locations.glob_paths(warehouse.spark, f"{checkpoint_dir}/commits/[0-9]*"):
        # Write an empty batch so readers find empty tables rather than missing ones.
        write_batch(warehouse.spark.createDataFrame([], stream.schema), NO_BATCH)


def first_seen(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    key: str,
    date_column: str,
    batch_id: int,
) -> DataFrame:
    """Return the distinct rows whose ``key`` did not appear in an earlier batch.

    Rows with the same key must be identical and have a non-null ``date_column``.

    ``dropDuplicates`` would need unbounded executor state to catch arbitrarily late duplicates. Instead, keys
    are appended to a date-partitioned table, and each batch reads only the partitions for its own dates.
    A replayed batch may append its keys again, which doesn't affect later results.
    """
    spark = warehouse.spark
    table_dir = warehouse.home(table)
    new_rows = materialize(batch_df.distinct())
    partition_paths = (
        f"{table_dir}/{date_column}={date}"
        for (date,) in new_rows.select(F.col(date_column).cast("string"))
        .distinct()
        .collect()
    )
    if existing_paths := [
        path for path in partition_paths if locations.exists(spark, path)
    ]:
        key_schema = new_rows.select(
            key, F.lit(batch_id).cast("long").alias("batch")
        ).schema
        seen_keys = (
            spark.read.schema(key_schema)
            .parquet(*existing_paths)
            .where(F.col("batch") < batch_id)
        )
        new_rows = materialize(
            new_rows.join(seen_keys, key, "left_anti").select(batch_df.columns)
        )
    new_keys = new_rows.select(
        key, F.lit(batch_id).cast("long").alias("batch"), date_column
    )
    new_keys.hint("rebalance", date_column).write.parquet(
        table_dir, mode="append", partitionBy=date_column
    )
    return new_rows


def merge_totals_idempotently(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    derived: Sequence[str] = (),
) -> None:
    """Add a batch's metrics (all columns except ``keys``) to a table of running totals per key.

    ``derived`` holds SQL expressions recomputed from the totals. The table is fully rewritten, so use keys whose
    cardinality doesn't grow with traffic, such as dates. The `LAST_BATCH` column is used to skip replayed batches.
    """
    metrics = batch_df
    if warehouse.exists(table):
        existing_totals = warehouse.read(table)
        if not existing_totals.where(F.col(LAST_BATCH) >= batch_id).isEmpty():
            return
        metrics = batch_df.union(existing_totals.select(batch_df.columns))
    sums = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in batch_df.columns
        if column not in keys
    ]
    warehouse.replace(
        table,
        metrics.groupBy(*keys)
        .agg(*sums)
        .selectExpr("*", *derived, f"{batch_id}L AS {LAST_BATCH}"),
    )


def upsert_latest(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> None:
    """Upsert a batch into a table that holds the latest row per non-null key. Only the batch is shuffled."""
    latest_rows = keep_latest(batch_df, [key], order_by)
    if not warehouse.exists(table):
        write_bucketed_table(warehouse, table, latest_rows, key)
        return
    existing_versions = warehouse.read(table).select(
        key, F.struct(*order_by).alias("_stored")
    )
    is_newer = F.isnull("_stored") | (F.struct(*order_by) > F.col("_stored"))
    upserts = materialize(
        latest_rows.join(existing_versions, key, "left")
        .where(is_newer)
        .select(batch_df.columns)
    )
    replace_rows_by_key(warehouse, table, upserts.select(key), upserts)
