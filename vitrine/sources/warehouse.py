"""Parquet tables with atomic writes.

Overwriting a Parquet directory in place deletes the old rows before the new ones exist. Instead, each write
goes to a new directory and is committed by updating the table's pointer file. A job that fails midway leaves
the table unchanged, a table can be rebuilt from itself, and no rows are ever deleted. Concurrent writes to
the same table are last-writer-wins.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.session import new_scratch_path, temporary_settings
from vitrine.sources import locations
from vitrine.sources.buckets import BucketSpec

_DATA_DIR = "_data"
_POINTER_FILE = "current.json"
_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class Warehouse:
    """A set of tables stored under ``root``. Their catalog schema names are prefixed with ``name``."""

    def __init__(
        self, spark: SparkSession, root: str, name: str = "collection"
    ) -> None:
        self.spark = spark
        self.name = name
        self.root = locations.full_uri(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, for isolated runs."""
        return cls(spark, new_scratch_path(spark), f"scratch_{uuid.uuid4().hex[:12]}")

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return locations.exists(self.spark, self._pointer_path(table))

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later writes don't affect the returned DataFrame."""
        pointer = self._pointer(table)
        path = f"{self.root}/{pointer['folder']}"
        schema = StructType.fromJson(pointer["schema"])
        if pointer["buckets"]:
            return BucketSpec(*pointer["buckets"]).read(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def location(self, table: str) -> str:
        """Return the table's current data directory."""
        return f"{self.root}/{self._pointer(table)['folder']}"

    def buckets(self, table: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it isn't bucketed."""
        spec_fields = self._pointer(table)["buckets"]
        return spec_fields and BucketSpec(*spec_fields)

    def replace(
        self, table: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Create or overwrite the table and return the committed snapshot."""
        data_path = _new_data_path()
        if buckets:
            buckets.write(df, f"{self.root}/{data_path}")
        else:
            df.write.parquet(f"{self.root}/{data_path}")
        return self._commit(table, data_path, df.schema, buckets)

    def replace_routed(
        self,
        df: DataFrame,
        route_column: str,
        table_columns: Mapping[str, Sequence[str]],
    ) -> list[DataFrame]:
        """Overwrite several tables in one pass over ``df`` and return their committed snapshots.

        ``route_column`` holds each row's target table; ``table_columns`` maps each table to its columns.
        """
        data_path, snapshots = _new_data_path(), []
        # With a concurrent writer per table, tasks don't have to sort by the partition column first.
        with temporary_settings(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(table_columns) + 1)},
        ):
            df.write.parquet(f"{self.root}/{data_path}", partitionBy=route_column)
        for table, columns in table_columns.items():
            partition_path = f"{data_path}/{route_column}={table}"
            locations.make_folder(self.spark, f"{self.root}/{partition_path}")
            snapshots.append(
                self._commit(
                    table,
                    partition_path,
                    StructType([df.schema[column] for column in columns]),
                    None,
                )
            )
        return snapshots

    def tables(self) -> list[str]:
        """List the names of all tables."""
        return [
            path.split("/")[-2]
            for path in locations.glob_paths(
                self.spark, f"{self.root}/*/{_POINTER_FILE}"
            )
        ]

    def unused_folders(self) -> list[str]:
        """List the data directories that no table references.

        They are safe to delete once no job is running and every target's models have been rebuilt: a published
        model keeps reading the snapshot it was built and tested on.
        """
        referenced_dirs = {
            self._pointer(table)["folder"].split("/")[1] for table in self.tables()
        }
        data_paths = locations.glob_paths(self.spark, f"{self.root}/{_DATA_DIR}/*")
        return [
            path
            for path in data_paths
            if path.rpartition("/")[2] not in referenced_dirs
        ]

    def home(self, table: str) -> str:
        """Validate the table name and return its base directory, ``<root>/<table>``."""
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"a table name is a lower-case identifier, not {table!r}")
        return f"{self.root}/{table}"

    def _pointer_path(self, table: str) -> str:
        return f"{self.home(table)}/{_POINTER_FILE}"

    def _pointer(self, table: str) -> dict:
        if not self.exists(table):
            raise LookupError(f"there is no table {table} in {self.root}")
        return json.loads(locations.read_text(self.spark, self._pointer_path(table)))

    def _commit(
        self, table: str, data_path: str, schema: StructType, buckets: BucketSpec | None
    ) -> DataFrame:
        pointer = {
            "folder": data_path,
            "schema": schema.jsonValue(),
            "buckets": buckets,
        }
        locations.write_text_atomically(
            self.spark, self._pointer_path(table), json.dumps(pointer)
        )
        return self.read(table)


class AppendOnlyTable:
    """An append-only warehouse table, written one numbered batch at a time.

    Each write goes to its own Parquet directory and is committed once Spark writes the ``_SUCCESS`` marker.
    """

    def __init__(self, warehouse: Warehouse, table: str) -> None:
        self._spark = warehouse.spark
        self._home = warehouse.home(table)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch, unless ``batch_id`` is already committed."""
        if not self._complete(f"{batch_id}_*"):
            df.write.parquet(f"{self._home}/{batch_id}_{uuid.uuid4().hex}")

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(
            int(path.rpartition("/")[2].partition("_")[0])
            for path in self._complete("*")
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batch_paths = self._complete("*")
        if not batch_paths:
            raise LookupError(f"nothing was stored in {self._home}")
        return self._spark.read.parquet(*batch_paths)

    def _complete(self, pattern: str) -> list[str]:
        markers = locations.glob_paths(self._spark, f"{self._home}/{pattern}/_SUCCESS")
        return [marker.rpartition("/")[0] for marker in markers]


def _new_data_path() -> str:
    return f"{_DATA_DIR}/{uuid.uuid4().hex}"
