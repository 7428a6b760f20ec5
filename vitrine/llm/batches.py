"""Utilities for processing Arrow text batches in size-bounded slices within Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import vitrine
from vitrine.llm.frames import sanitize_text, with_struct_fields

SLICE_BYTES = 3 * 1024**2

Shared = TypeVar("Shared")


class OutputSchema:
    """A task's output schema in both Spark and Arrow formats."""

    def __init__(self, columns: str) -> None:
        self.spark = StructType.fromDDL(columns)
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, *columns: Sequence) -> pa.RecordBatch:
        """Build a record batch from Arrow arrays, NumPy arrays or lists."""
        return pa.record_batch(list(columns), schema=self.arrow)

    def table(self, *columns: Sequence) -> pa.Table:
        """Build an Arrow table from the same inputs as `batch`."""
        return pa.Table.from_batches([self.batch(*columns)])


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library path to the workers' PYTHONPATH, as required when running from a source checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(vitrine.__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def broadcast_value(spark: SparkSession, value: Shared) -> Broadcast[Shared]:
    """Broadcast an object of bounded size. Workers reuse their copy, including any cached state, across tasks."""
    add_library_to_worker_path(spark)
    return spark.sparkContext.broadcast(value)


def with_text_features(
    docs: DataFrame,
    text_col: str,
    feature_fn: Callable[[pa.Array], Sequence[Sequence]],
    columns: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Add ``columns`` (a DDL schema) by applying ``feature_fn`` to arrays of texts. Null text is treated as empty.

    Only the text column is sent to Python, so other columns can have any type and column pruning still applies.
    """
    add_library_to_worker_path(docs.sparkSession)
    schema = OutputSchema(columns)

    @F.arrow_udf(schema.spark)
    def compute_features(texts: pa.Array) -> pa.Array:
        batches = [
            schema.batch(*feature_fn(texts[text_slice]))
            for text_slice in text_slices(texts, slice_bytes)
        ]
        _release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return with_struct_fields(docs, compute_features(sanitize_text(text_col)))


def text_slices(texts: pa.Array, slice_bytes: int | None = None) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` each, without splitting individual texts."""
    _, offsets = get_text_buffers(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // (slice_bytes or SLICE_BYTES))) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *starts.tolist(), len(texts)])
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `text_slices` to its ``text`` column."""
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            yield batch[text_slice]
            _release_memory()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets: the start of each text, followed by the total length."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    # Replace empty strings with null, since Arrow would split them into a single empty word.
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def count_runs_longer_than(lengths: np.ndarray) -> np.ndarray:
    """Count the runs longer than ``n`` for each ``n`` in ``range(max(lengths))``."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def _release_memory() -> None:
    """Release unused Arrow pool memory. Workers outlive tasks, so it would otherwise count against the executor."""
    pa.default_memory_pool().release_unused()
