"""Per-document sums of values computed once per distinct unit, such as a word or a pre-token.

Word frequencies make the document-to-unit join heavily skewed, so frequent units are broadcast, up to a fixed
size limit, and summed map-side. Only rare units are shuffled, and none of them is a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    OutputSchema,
    with_text_features,
    add_library_to_worker_path,
    lengths_to_offsets,
    broadcast_value,
    slice_batches,
)
from vitrine.session import materialize

BROADCAST_BYTES = 16 * 1024**2

# Units that are rarer or longer than these limits aren't worth broadcasting.
_MIN_BROADCAST_OCCURRENCES = 4
_MAX_BROADCAST_UNIT_BYTES = 256

SplitFn = Callable[[pa.Array], pa.ListArray | pa.LargeListArray]


def count_units(
    docs: DataFrame, split: SplitFn, marked: Column | None = None
) -> DataFrame:
    """Tokenize ``text`` with ``split`` and count each ``unit``'s ``occurrences``, overall and in ``marked`` rows."""
    add_library_to_worker_path(docs.sparkSession)
    schema = OutputSchema("unit STRING, occurrences BIGINT, marked BIGINT")

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            distinct, unit_ids, text_ids = _dictionary_encode_units(
                split(batch["text"])
            )
            marked_ids = unit_ids[
                batch["marked"].to_numpy(zero_copy_only=False)[text_ids]
            ]
            yield schema.batch(
                distinct,
                np.bincount(unit_ids),
                np.bincount(marked_ids, minlength=len(distinct)),
            )

    is_marked = F.lit(False) if marked is None else marked.eqNullSafe(True)
    counts = docs.select("text", is_marked.alias("marked")).mapInArrow(
        count_per_batch, schema.spark
    )
    return counts.groupBy("unit").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("marked").alias("marked")
    )


def sum_over_units(
    docs: DataFrame, split: SplitFn, vocabulary: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Replace ``text`` with the sums of the vocabulary's ``values`` over its units, counting every occurrence.

    ``vocabulary`` is the materialized output of `count_units` on the same texts, with the values added as columns.
    """
    dtypes = dict(vocabulary.dtypes)
    is_frequent = _broadcast_vocabulary_filter(
        vocabulary, bytes_per_row=4 + 8 * len(values)
    )
    frequent = broadcast_value(
        docs.sparkSession,
        vocabulary.where(is_frequent).select("unit", *values).toArrow(),
    )

    def sum_frequent_units(texts: pa.Array) -> list:
        distinct, unit_ids, text_ids = _dictionary_encode_units(split(texts))
        indices = pc.index_in(frequent.value["unit"], distinct)
        matched = frequent.value.filter(indices.is_valid())
        indices = indices.drop_null().to_numpy()
        sums = []
        for name in values:
            unit_values = np.bincount(indices, matched[name].to_numpy(), len(distinct))
            sums.append(np.bincount(text_ids, unit_values[unit_ids], len(texts)))
        is_rare = (np.bincount(indices, minlength=len(distinct)) == 0)[unit_ids]
        return [
            *sums,
            _unit_frequencies_per_text(
                distinct, unit_ids[is_rare], text_ids[is_rare], len(texts)
            ),
        ]

    columns = [
        *(f"{name} {dtypes[name]}" for name in values),
        "rare ARRAY<STRUCT<unit: STRING, frequency: INT>>",
    ]
    features = with_text_features(
        docs, "text", sum_frequent_units, ", ".join(columns)
    ).drop("text")
    # Materialize to keep the generated row ids stable. They distinguish documents with duplicate or null ids.
    partial_sums = materialize(
        features.withColumn("row", F.monotonically_increasing_id())
    )
    rare = partial_sums.select("row", F.inline("rare")).join(
        vocabulary.where(~is_frequent), "unit"
    )
    rare_sums = rare.groupBy("row").agg(
        *(
            F.sum(F.col("frequency") * F.col(name)).alias(f"rare_{name}")
            for name in values
        )
    )
    passthrough_columns = [name for name in docs.columns if name != "text"]
    totals = (F.expr(f"{name} + coalesce(rare_{name}, 0) AS {name}") for name in values)
    return partial_sums.join(rare_sums, "row", "left").select(
        *passthrough_columns, *totals
    )


def _dictionary_encode_units(
    lists: pa.ListArray | pa.LargeListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct units, plus the unit index and text index of each occurrence."""
    encoded = lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lists.value_parent_indices().to_numpy(),
    )


def _unit_frequencies_per_text(
    distinct: pa.Array, unit_ids: np.ndarray, text_ids: np.ndarray, texts: int
) -> pa.ListArray:
    """Return a list of distinct units and their frequencies for each text."""
    pairs, frequencies = np.unique(text_ids << 32 | unit_ids, return_counts=True)
    fields = [distinct.take(pairs & 0xFFFFFFFF), pa.array(frequencies, pa.int32())]
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=texts))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["unit", "frequency"])
    )


def _broadcast_vocabulary_filter(vocabulary: DataFrame, bytes_per_row: int) -> Column:
    """Build a predicate that selects the most frequent units that fit in `BROADCAST_BYTES`."""
    size = F.octet_length("unit")
    occurrences = F.col("occurrences")
    is_eligible = (occurrences >= _MIN_BROADCAST_OCCURRENCES) & (
        size <= _MAX_BROADCAST_UNIT_BYTES
    )
    # Four buckets per power of two limit the collected histogram to 256 rows.
    bucket = F.floor(4 * F.log2(occurrences))
    histogram = (
        vocabulary.where(is_eligible)
        .groupBy(bucket)
        .agg(F.sum(size + bytes_per_row))
        .collect()
    )
    remaining_bytes = BROADCAST_BYTES
    for bucket_id, bucket_bytes in sorted(histogram, reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return is_eligible & (bucket > bucket_id)
    return is_eligible
