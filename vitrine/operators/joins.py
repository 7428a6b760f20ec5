"""Join a skewed table to a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from vitrine.functions.expressions import quote_name, require_choice
from vitrine.session import shuffle_partitions

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.001


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with at most one row per ``key``, handling skew in the join key.

    A lookup within Spark's broadcast threshold uses a regular join. Otherwise this uses `salted_join` with hot
    keys detected in a sample of ``df``. Pass ``sample_from`` to sample a DataFrame that is cheaper to read.
    Spark's skew join optimization skips joins whose lookup side is an aggregation, as most lookups are.
    """
    if _fits_broadcast(lookup):
        return salted_join(df, lookup, key, [], how)
    sample_source = df if sample_from is None else sample_from
    hot = find_hot_keys(
        sample_source.select(
            F.col(key).try_cast(_join_key_type(df, lookup, key)).alias(key)
        ),
        key,
    )
    return salted_join(df, lookup, key, hot, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, hot: Sequence[int], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting the ``hot`` keys and replicating their lookup rows for each salt value.

    ``hot`` comes from `find_hot_keys` or `hot_keys_from_counts`. A missed hot key affects performance, not results.
    """
    require_choice("how", how, ("inner", "left", "left_semi", "left_anti"))
    if not hot:
        return df.join(lookup, key, how)
    num_salts = shuffle_partitions(df.sparkSession)
    is_hot = _hash_key(F.col(key).try_cast(_join_key_type(df, lookup, key))).isin(
        list(hot)
    )
    # Salt by input partition id, which spreads even exact duplicates and is stable across task retries.
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is null or not in ``keys``, a single-column DataFrame of distinct keys.

    The join isn't salted, so input bucketed by the key isn't shuffled. Instead, rows with hot keys are anti-joined
    separately against a broadcast of the hot subset of ``keys``, which has at most `MAX_HOT_KEYS` rows.
    """
    (key,) = keys.columns
    columns = [quote_name(name) for name in df.columns]
    if hot := find_hot_keys(df, key):
        is_hot = _hash_key(F.col(key).cast(df.schema[key].dataType)).isin(hot)
        unmatched_hot_rows = df.where(is_hot).join(
            F.broadcast(keys.where(is_hot)), key, "left_anti"
        )
        return (
            df.where(~is_hot)
            .join(keys, key, "left_anti")
            .union(unmatched_hot_rows)
            .select(columns)
        )
    return df.join(keys, key, "left_anti").select(columns)


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Sample ``df`` and return the hashes of keys, including null, estimated to have too many rows for one task."""
    sampled = df.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key)
    return hot_keys_from_counts(
        sampled.agg((F.count("*") / SAMPLE_FRACTION).alias("estimate")), key, "estimate"
    )


def hot_keys_from_counts(counts: DataFrame, key: str, count: str) -> list[int]:
    """Return hot key hashes like `find_hot_keys`, using precomputed row counts per key."""
    top_keys = (
        counts.where(F.col(count) >= HOT_KEY_ROWS)
        .orderBy(F.desc(count))
        .limit(MAX_HOT_KEYS)
    )
    return [
        key_hash for (key_hash,) in top_keys.select(_hash_key(F.col(key))).collect()
    ]


def _join_key_type(df: DataFrame, lookup: DataFrame, key: str) -> str:
    """Return the type to cast join keys to so that matching keys have equal hashes.

    This is the key's type in ``df`` unless it is a string: strings like "1" and "01" can match the same number or date.
    """
    left_type, right_type = (
        side.select(key).schema[0].dataType for side in (df, lookup)
    )
    if not isinstance(left_type, StringType):
        return left_type.simpleString()
    if isinstance(right_type, NumericType):
        return "bigint" if isinstance(right_type, IntegralType) else "double"
    return right_type.simpleString()


def _hash_key(key: Column) -> Column:
    return F.xxhash64(key)


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
