"""Read API responses that were saved as JSON files rather than logged by the crawler."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.periods import from_epoch
from vitrine.session import allow_duplicate_json_keys
from vitrine.sources.responses import (
    parse_departments,
    parse_objects,
    parse_usable_responses,
)


def read_objects(
    spark: SparkSession, path: str, one_per_file: bool = False
) -> DataFrame:
    """Read objects from JSON Lines, or one record per file if ``one_per_file``. Malformed records are skipped."""
    return parse_objects(
        parse_usable_responses(_read_as_responses(spark, path, one_per_file))
    )


def read_departments(spark: SparkSession, path: str) -> DataFrame:
    """Read departments from the most recently modified file that contains a department list."""
    return parse_departments(_read_as_responses(spark, path, one_per_file=True))


def _read_as_responses(spark: SparkSession, path: str, one_per_file: bool) -> DataFrame:
    """Wrap each JSON document as a successful response, so it can be parsed the same way as a logged response."""
    allow_duplicate_json_keys(spark)
    return spark.read.text(path, wholetext=one_per_file).select(
        F.col("_metadata.file_path").alias("response_id"),
        from_epoch(
            F.unix_micros("_metadata.file_modification_time"), "microseconds"
        ).alias("requested_at"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("body"),
    )
