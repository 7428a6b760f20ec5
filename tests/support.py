"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import itertools
import json
import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.functions.expressions import to_column
from vitrine.sources.schemas import TABLE_SCHEMAS
from vitrine.sources.tables import table_path
from vitrine.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from a DDL schema string and the given rows."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write every input table to ``folder``. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_rows(Path(table_path(str(folder), name)), name, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping[str, Any]]) -> None:
    """Write one Parquet file using the schema of the input table ``table_name``."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result.collect()]


def collect_values(df: DataFrame) -> list[Any]:
    """Collect the values of a single-column DataFrame."""
    return [value for (value,) in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_counts = Counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual)
    )
    expected_counts = Counter(map(tuple, expected))
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    rows_match = len(extra) == len(missing) and all(map(_is_close, extra, missing))
    assert (
        rows_match
    ), f"{len(extra)} unexpected rows: {extra[:3]}\n{len(missing)} missing rows: {missing[:3]}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, json_columns: Collection[str] = ()
) -> None:
    """Assert that the schema and rows match a DuckDB query result. ``json_columns`` are compared as JSON values."""
    expected = run_sql(data_dir, sql)
    schemas = to_arrow_schema(actual.schema), expected.schema
    actual_fields, expected_fields = (
        list(zip(schema.names, schema.types)) for schema in schemas
    )
    assert (
        actual_fields == expected_fields
    ), f"the columns are {actual_fields}, not {expected_fields}"
    json_mask = [name in json_columns for name in actual.columns]
    assert_rows_equal(
        *(
            _normalize_json_columns(collect_rows(result), json_mask)
            for result in (actual, expected)
        )
    )


def evaluate(
    spark: SparkSession,
    schema_ddl: str,
    rows: Iterable[Sequence[Any]],
    *expressions: Column | str,
) -> list:
    """Evaluate expressions on each row, in order. Return scalars for one expression, or tuples for several."""
    result_df = table(spark, schema_ddl, rows).select(*map(to_column, expressions))
    return (
        collect_values(result_df) if len(expressions) == 1 else collect_rows(result_df)
    )


@contextmanager
def stopped_before_commit(table_name: str, commits_allowed: int = 0) -> Iterator[None]:
    """Inject a failure between writing a table's rows and committing them, and expect the ``with`` block to raise."""
    original_commit = Warehouse._commit
    original_write = DataFrameWriter.parquet
    commit_counter = itertools.count()

    def commit_or_fail(warehouse: Warehouse, name: str, *args: Any) -> DataFrame:
        if name == table_name and next(commit_counter) >= commits_allowed:
            raise InterruptedError("stopped by the test")
        return original_commit(warehouse, name, *args)

    def write_batch_or_fail(
        writer: DataFrameWriter, folder: str, **options: Any
    ) -> None:
        if (
            Path(folder).parent.name == table_name
            and next(commit_counter) >= commits_allowed
        ):
            original_write(
                writer.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
                ),
                folder,
                **options,
            )
            raise InterruptedError("stopped by the test")
        original_write(writer, folder, **options)

    with (
        mock.patch.object(Warehouse, "_commit", commit_or_fail),
        mock.patch.object(DataFrameWriter, "parquet", write_batch_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_json_columns(
    rows: Iterable[tuple], json_mask: Sequence[bool]
) -> list[tuple]:
    def normalize(text: str | None) -> str | None:
        try:
            return json.dumps(json.loads(text), sort_keys=True)
        except (TypeError, ValueError):
            return text

    return [
        tuple(
            normalize(value) if is_json else value
            for is_json, value in zip(json_mask, row)
        )
        for row in rows
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _is_close(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
