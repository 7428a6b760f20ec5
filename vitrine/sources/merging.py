"""Merge changes into a warehouse table by key, shuffling only the changed rows.

The table is bucketed by its key. It is still rewritten in full, which makes each merge atomic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine.operators import joins
from vitrine.session import shuffle_partitions
from vitrine.sources.buckets import BucketSpec
from vitrine.sources.warehouse import Warehouse


def write_bucketed_table(
    warehouse: Warehouse, table: str, df: DataFrame, key: str
) -> DataFrame:
    """Create or replace a table bucketed for `replace_rows_by_key`, with one bucket per shuffle partition."""
    # Unlike a repartition, a rebalance spreads the bucket of a hot key over several tasks.
    return warehouse.replace(
        table,
        df.hint("rebalance", key),
        BucketSpec(key, shuffle_partitions(warehouse.spark)),
    )


def replace_rows_by_key(
    warehouse: Warehouse, table: str, keys: DataFrame, updates: DataFrame
) -> DataFrame:
    """Replace the rows matching the distinct ``keys`` with ``updates``, and return the updated table.

    Columns missing from ``updates`` are filled with nulls. A table not yet bucketed by the key is shuffled once.
    """
    existing, bucket_spec, (key,) = (
        warehouse.read(table),
        warehouse.buckets(table),
        keys.columns,
    )
    if keys.isEmpty():
        return existing
    unchanged = joins.anti_join_keys(existing, keys)
    if bucket_spec is None or bucket_spec.key != key:
        return write_bucketed_table(
            warehouse,
            table,
            unchanged.unionByName(updates, allowMissingColumns=True),
            key,
        )
    repartitioned = updates.repartition(bucket_spec.number, key)
    return warehouse.replace(
        table,
        unchanged.unionByName(repartitioned, allowMissingColumns=True),
        bucket_spec,
    )
