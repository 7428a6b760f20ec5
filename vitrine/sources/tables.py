"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.session import allow_duplicate_json_keys
from vitrine.sources import locations
from vitrine.sources.schemas import TABLE_SCHEMAS

BATCH_BYTES = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with only the columns in its declared schema."""
    allow_duplicate_json_keys(spark)
    return _select_declared_columns(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name)), name
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that inspect or adapt to that schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_distinct_hits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated page hits, selecting ``hit_id`` and ``columns``.

    Delivery is at-least-once and duplicates are identical, so ``distinct`` is sufficient.
    """
    return (
        read_table(spark, data_dir, "page_hits").select("hit_id", *columns).distinct()
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a table as a file stream, in micro-batches of about ``batch_bytes``."""
    allow_duplicate_json_keys(spark)
    path = table_path(data_dir, name)
    if locations.is_file(spark, path):
        # The file stream source requires a directory or a glob, so express the file path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, Spark skips files modified more than a week before the newest file it has read.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return _select_declared_columns(
        reader.schema(TABLE_SCHEMAS[name]).parquet(path), name
    )


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Drop columns added by partition discovery, such as the ingestion date."""
    return df.to(StructType.fromDDL(TABLE_SCHEMAS[name]))
