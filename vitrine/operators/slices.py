"""Cutting a sort order into slices, so that ordered work on one huge group runs in many tasks.

A window sends a whole group to one task. Instead, a sample of the sort keys serves as cut points, and
each row looks up the slice it falls in. Slices are then sorted independently, and only their edges need
to be reconciled. The sample decides how even the slices are, never what a result is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.expressions import Expr, quote_name, to_column
from vitrine.session import shuffle_partitions

SORT_KEY = "_sort_key"
SLICE = "_slice"
IS_BOUNDARY = "_is_cut"

MIN_ROWS_PER_SLICE = 5000

# Slices are hashed to tasks, which evens out only if each gets several. The cut points go to every task,
# so their number is limited.
_SLICES_PER_PARTITION = 16
_MAX_SLICES = 30_000
_SAMPLES_PER_SLICE = 8


def with_slice(df: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Add ``_slice``, which rises with ``_sort_key``, and ``_is_cut``, true for the key that ends a slice.

    Cut points are drawn from the ``_sort_key`` of ``sample_from``, by default of ``df``. That table is
    counted at once and sampled later, so it must give the same rows every time, and should be cheap to read.
    """
    keys = (df if sample_from is None else sample_from).select(SORT_KEY)
    rows = keys.count()
    wanted = shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION
    slices = min(wanted, _MAX_SLICES, rows // MIN_ROWS_PER_SLICE + 1)
    most_cuts = 2 * slices
    cuts = _sample_slice_boundaries(keys, rows // slices + 1, most_cuts)

    # A binary search for the number of cuts below the key. Written out step by step, it runs as generated code.
    below, key = F.col(SLICE), F.col(SORT_KEY)
    sliced = df.withColumn(SLICE, F.lit(0))
    for step in (2**power for power in reversed(range(most_cuts.bit_length()))):
        sliced = sliced.withColumn(
            SLICE,
            F.when(F.get(cuts, below + (step - 1)) < key, below + step).otherwise(
                below
            ),
        )
    return sliced.withColumn(IS_BOUNDARY, F.get(cuts, below).eqNullSafe(key))


def with_row_number(
    df: DataFrame, order_by: Sequence[Expr], number_as: str
) -> DataFrame:
    """Number the rows of a stored table from 1, ascending with nulls first, without sorting them all in one task."""
    key = F.struct(
        *(to_column(term).alias(f"term{n}") for n, term in enumerate(order_by))
    )
    sliced = with_slice(df.withColumn(SORT_KEY, key))
    earlier = F.sum("count").over(Window.orderBy(SLICE)) - F.col("count")
    bases = sliced.groupBy(SLICE).count().select(SLICE, earlier.alias("_earlier"))
    number = F.col("_earlier") + F.row_number().over(
        Window.partitionBy(SLICE).orderBy(SORT_KEY)
    )
    # The number of slices has a fixed limit.
    return sliced.join(F.broadcast(bases), SLICE).select(
        *map(quote_name, df.columns), number.alias(number_as)
    )


def _sample_slice_boundaries(keys: DataFrame, spacing: int, most: int) -> Column:
    """A sorted array of at most ``most`` distinct keys that lie about ``spacing`` keys apart.

    They are every few of a larger sample, which is picked by hash so that a retry picks the same.
    """
    every = min(_SAMPLES_PER_SLICE, spacing)
    sample = keys.where(F.pmod(F.xxhash64(SORT_KEY), spacing // every) == 0)
    spaced = f"filter(sort_array(collect_set({SORT_KEY})), (key, place) -> (place + 1) % {every} = 0)"
    return sample.selectExpr(f"slice({spaced}, 1, {most})").scalar()
