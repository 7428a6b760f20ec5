"""Parquet directories bucketed by a key, so that joins on that key avoid shuffling them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.functions.expressions import quote_name, quote_text


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed on ``key`` into ``number`` buckets and sorted by ``key`` within each file."""

    key: str
    number: int

    def write(self, df: DataFrame, folder: str) -> None:
        """Write without a shuffle. Each task writes one file per bucket it has rows for, so repartition first."""
        with _temp_table_name(df.sparkSession) as name:
            df.write.bucketBy(self.number, self.key).sortBy(self.key).saveAsTable(
                name, "parquet", path=folder
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory created by `write`."""
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({quote_name(self.key)}) INTO {self.number} BUCKETS LOCATION {quote_text(folder)}"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. The table is external, so dropping it preserves its files.
    """
    name = f"vitrine_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
