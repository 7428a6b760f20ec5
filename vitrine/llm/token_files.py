"""Token ids stored as flat binary files that a training job can memory-map.

A folder contains a Parquet ``manifest`` and three little-endian files for each shard that it lists:

* ``<name>.tokens``: the token ids of all documents, as unsigned integers of ``token_bytes`` (2 or 4) bytes
* ``<name>.offsets``: each document's start offset, followed by the total token count, as unsigned 64-bit integers
* ``<name>.doc_ids``: the document ids as signed 64-bit integers; documents with a null id come last and have no entry

The manifest's ``first_token`` and ``first_doc`` are cumulative totals over all earlier shards, so the shards form one
sequence. Each task attempt writes under a unique name, and Spark commits the manifest last. Orphaned files
from a lost executor are therefore never read, and a folder without a manifest is incomplete.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    OutputSchema,
    add_library_to_worker_path,
    broadcast_value,
    slice_batches,
)
from vitrine.llm.frames import column, sanitize_text
from vitrine.llm.tokenizer import Tokenizer, ids_to_bytes
from vitrine.session import materialize, shuffle_partitions
from vitrine.sources import locations

TOKENS_PER_READ = 2 * 1024**2

_SUFFIXES = ("tokens", "offsets", "doc_ids")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, write them to ``folder`` in ascending integer id order, and return the manifest.

    ``folder`` must not already contain a manifest, and must be accessible to every executor through PyArrow: a shared
    mount, HDFS or an object store. ``end_id`` is appended to each document. Each shard is one sorted partition.

    Null or empty text produces only the end id, and long texts are not truncated. Duplicate rows are
    preserved, ties on id are broken by a hash of the text, and null ids sort last. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = locations.full_uri(spark, folder)
    if locations.exists(spark, _manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer = Tokenizer(tokenizer_path)
    token_bytes = 2 if max(tokenizer.largest_id, end_id or 0) < 2**16 else 4
    tokenizer_bc = broadcast_value(spark, tokenizer)
    schema = OutputSchema(
        "shard INT, name STRING, token_bytes INT, n_docs BIGINT, n_tokens BIGINT"
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        filesystem, path = _resolve_filesystem(folder)
        filesystem.create_dir(path)
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    filesystem.open_output_stream(f"{path}/{name}.{suffix}")
                )
                for suffix in _SUFFIXES
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in slice_batches(chain([first_batch], batches)):
                token_ids, offsets = tokenizer_bc.value.encode(batch["text"], end_id)
                tokens_file.write(token_ids.astype(f"<u{token_bytes}"))
                offsets_file.write((offsets[1:] + n_tokens).astype("<u8"))
                doc_ids_file.write(batch["id"].drop_null().to_numpy().astype("<i8"))
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
        yield schema.batch([shard_id], [name], [token_bytes], [n_docs], [n_tokens])

    texts_df = docs.select(
        column(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    # The text hash breaks ties between rows with the same id and lets them spread across shards.
    sorted_df = texts_df.orderBy(F.asc_nulls_last("id"), F.xxhash64("text"))
    shards = materialize(sorted_df.mapInArrow(write_shard, schema.spark))
    cumulative_window = Window.orderBy("shard")
    offset_cols = {
        "first_doc": F.sum("n_docs").over(cumulative_window) - F.col("n_docs"),
        "first_token": F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens"),
    }
    shards.withColumns(offset_cols).write.parquet(_manifest_path(folder))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a folder of token files, with one row per shard."""
    return spark.read.parquet(_manifest_path(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is packed as little-endian unsigned 32-bit integers, regardless of the token width on disk.
    """
    add_library_to_worker_path(spark)
    folder = locations.full_uri(spark, folder)
    schema = OutputSchema(
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_ids BINARY"
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from (
                schema.batch(*columns) for columns in _read_shard(folder, **shard)
            )

    shards = read_manifest(spark, folder).select("name", "token_bytes", "first_token")
    return shards.repartition(shuffle_partitions(spark)).mapInArrow(
        read_shards, schema.spark
    )


def _read_shard(
    folder: str, name: str, token_bytes: int, first_token: int
) -> Iterator[tuple]:
    """Yield the `read_token_files` columns for one shard, in chunks of about `TOKENS_PER_READ` tokens."""
    filesystem, path = _resolve_filesystem(folder)
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(filesystem.open_input_file(f"{path}/{name}.{suffix}"))
            for suffix in _SUFFIXES
        )
        offsets = np.frombuffer(offsets_file.read(), "<u8").astype(np.int64)
        doc_ids = pa.array(np.frombuffer(doc_ids_file.read(), "<i8"))
        doc_ids = pa.concat_arrays(
            [doc_ids, pa.nulls(len(offsets) - 1 - len(doc_ids), doc_ids.type)]
        )
        chunk_boundaries = np.flatnonzero(np.diff(offsets[:-1] // TOKENS_PER_READ)) + 1
        for start, end in pairwise([0, *chunk_boundaries.tolist(), len(doc_ids)]):
            local_offsets = offsets[start : end + 1] - offsets[start]
            token_ids = np.frombuffer(
                tokens_file.read_buffer(local_offsets[-1] * token_bytes),
                f"<u{token_bytes}",
                local_offsets[-1],
            )
            yield doc_ids[start:end], first_token + offsets[start:end], np.diff(
                local_offsets
            ), ids_to_bytes(token_ids, local_offsets)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path. Local and mounted files are memory-mapped for reading."""
    if urlsplit(folder).scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), os.path.normpath(
            folder.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _manifest_path(folder: str) -> str:
    return f"{str(folder).rstrip('/')}/manifest"
