"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    OutputSchema,
    enumerate_runs,
    lengths_to_offsets,
    broadcast_value,
    slice_batches,
)
from vitrine.llm.frames import column, sanitize_text
from vitrine.llm.tokenizer import Tokenizer, ids_to_bytes

# A sequence id holds the partition id in its high bits and a per-partition counter in this many low bits.
_SEQUENCE_BITS = 36


class BestFitPacker:
    """Online best-fit bin packer that closes the fullest bin when the limit on open bins is exceeded.

    Bit ``f`` of a bitset is set if some open bin has free capacity ``f``. The best fit for an item is then
    the lowest set bit at or above the item's size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity, self._limit = capacity, open_bins
        self._bins_by_free: defaultdict[int, list[int]] = defaultdict(list)
        self._free_bits = self._open = self._started = 0

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset within it."""
        if candidate_bits := self._free_bits >> size:
            free_space = size + _lowest_set_bit(candidate_bits)
            bin_id = self._remove(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > size:
            self._add(free_space - size, bin_id)
        if self._open > self._limit:
            self._remove(_lowest_set_bit(self._free_bits))
        return bin_id, self._capacity - free_space

    def _add(self, free_space: int, bin_id: int) -> None:
        self._bins_by_free[free_space].append(bin_id)
        self._free_bits |= 1 << free_space
        self._open += 1

    def _remove(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_bits ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    sequence_length: int,
    end_id: int,
    open_bins: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and assign them to sequences with `BestFitPacker`.

    A document longer than ``sequence_length`` is split into pieces of that length, with the remainder in the first.
    Returns one row per piece: the id, ``piece`` (zero-based), ``start`` (in its document), ``length``, ``sequence_id``,
    ``offset`` (in its sequence) and ``token_ids`` (serialized as little-endian unsigned 32-bit integers).

    Each input partition is packed independently, without a shuffle. Partitions are sorted first so that task
    retries are deterministic, then packed in batches of a few megabytes, longest piece first.

    A null or empty text produces one piece containing only ``end_id``. Duplicate rows, and rows with equal or null
    ids, are packed as separate documents. Pieces of equal length are packed in id order. Empty input returns no
    rows. Other columns are ignored.
    """
    if sequence_length < 1 or open_bins < 1:
        raise ValueError("sequence_length and open_bins must be at least 1")
    broadcast_tokenizer = broadcast_value(docs.sparkSession, Tokenizer(tokenizer_path))
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    schema = OutputSchema(
        f"id {texts.dtypes[0][1]}, piece INT, start BIGINT, length BIGINT, "
        "sequence_id BIGINT, offset BIGINT, token_ids BINARY"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(sequence_length, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in slice_batches(batches):
            token_ids, offsets = broadcast_tokenizer.value.encode(batch["text"], end_id)
            doc_indices, piece_indices, starts, lengths = _split_into_pieces(
                np.diff(offsets), sequence_length
            )
            longest_first = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(lengths), 2), np.int64)
            placements[longest_first] = [
                packer.place(length) for length in lengths[longest_first].tolist()
            ]
            yield schema.batch(
                batch["id"].take(doc_indices),
                piece_indices,
                starts,
                lengths,
                base_sequence_id + placements[:, 0],
                placements[:, 1],
                ids_to_bytes(token_ids, lengths_to_offsets(lengths)),
            )

    return (
        texts.sortWithinPartitions("id", "text")
        .mapInArrow(pack_partition, schema.spark)
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by ``sequence_id`` into concatenated ``token_ids`` and piece ``offsets``."""
    return pieces.groupBy("sequence_id").agg(
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY `offset`) AS token_ids"),
        F.expr("sort_array(collect_list(`offset`)) AS offsets"),
    )


def _split_into_pieces(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split documents by length, and return each piece's document index, piece index, start offset and length."""
    piece_counts = -(-doc_lengths // max_length)
    doc_indices, piece_indices = enumerate_runs(piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    return doc_indices, piece_indices, starts, ends - starts


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
