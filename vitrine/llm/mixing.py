"""Upsample and downsample corpus sources to reach target proportions. Uses only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.frames import WORD_PATTERN, column, null_safe_join_key, sanitize_text
from vitrine.operators.joins import lookup_join
from vitrine.operators.slices import with_row_number
from vitrine.operators.values import deterministic_rand
from vitrine.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""
    return F.regexp_count(sanitize_text(text_col), F.lit(WORD_PATTERN)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
    trials: int = 32,
    keep_skipped: bool = False,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Resample each document at its source's sampling rate. See `compute_source_rates` for the shared arguments.

    A rate of 2.3 gives every document two copies, and a third with probability 0.3. Sampling uses a seeded hash of
    the id, so it is deterministic across reruns and task retries. Sampling variance can leave a small source far from
    its target, so each source uses the best of ``trials`` seeds, all derived from ``seed``.

    Adds ``size``, ``source_size``, ``target`` and ``copy`` (zero-based), replacing existing columns with those names.
    With ``keep_skipped``, an unsampled document is retained as a single row with a null ``copy``.

    A null source forms its own group. A null or empty text has size 0 and is sampled normally, and long texts are
    not truncated. Duplicate rows are all counted, and rows with equal or null ids share the same random draw. Empty
    input returns no rows.
    """
    added_cols = ("size", "source_size", "target", "copy")
    keyed_docs = docs.select(
        F.struct(
            *(column(name) for name in docs.columns if name.lower() not in added_cols)
        ).alias("document"),
        F.xxhash64(F.lit(seed), column(id_col)).alias("ticket"),
        column(source_col).alias("source"),
        null_safe_join_key(column(source_col)).alias("key"),
        _size_or_default(size).alias("size"),
    )
    doc_sizes = materialize(keyed_docs.drop("document"))
    rates = compute_source_rates(
        doc_sizes, weights, budget_share, max_repeats, F.col("size")
    )
    docs_with_rates = lookup_join(
        keyed_docs, _with_best_trial(doc_sizes, rates, trials), "key"
    )
    n_copies = F.floor("rate").cast("int") + _sample_extra_copy(F.col("trial"))
    explode_fn = F.explode_outer if keep_skipped else F.explode
    copy_indices = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
    return docs_with_rates.select(
        "document.*",
        "size",
        "source_size",
        "target",
        explode_fn(copy_indices).alias("copy"),
    )


def compute_source_rates(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    size: Column | None = None,
    source_col: str = "source",
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target`` and sampling ``rate`` (target / size) for each ``source``.

    ``size`` defaults to the document's word count. The budget, ``budget_share`` times the corpus size, is allocated by
    weight. Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed by weight.

    ``weights`` is either a mapping from source to weight (0 if omitted) or a list assigned round-robin to the sources
    in code point order, nulls last. Sources are never collected to the driver, so there can be any number of them.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_share, max_repeats) < 0:
        raise ValueError(
            "there must be weights, and none of them, budget_share or max_repeats may be negative"
        )
    doc_sizes = docs.select(
        column(source_col).cast("string").alias("source"),
        _size_or_default(size).alias("size"),
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted_sources = (
        _assign_weights_by_name(sources, weights)
        if isinstance(weights, Mapping)
        else _assign_weights_round_robin(sources, weights)
    )
    size_cap = F.col("source_size") * float(max_repeats)
    target = F.least(
        size_cap,
        F.col("weight")
        * _solve_size_per_weight(weighted_sources, size_cap, budget_share),
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    return weighted_sources.withColumns({"target": target, "rate": rate})


def _size_or_default(size: Column | None) -> Column:
    return word_count() if size is None else F.coalesce(size.cast("long"), F.lit(0))


def _sample_extra_copy(trial: Column) -> Column:
    """Return 1 with probability equal to the fractional part of the rate, otherwise 0."""
    return (deterministic_rand("ticket", trial) < F.col("rate") % 1).cast("int")


def _with_best_trial(doc_sizes: DataFrame, rates: DataFrame, trials: int) -> DataFrame:
    """Return each source's join ``key``, rate and the ``trial`` closest to its target size. Ties go to the first."""
    keyed_rates = rates.select(
        null_safe_join_key(F.col("source")).alias("key"),
        "source_size",
        "target",
        "rate",
    )
    extra_sizes = (
        F.sum(F.col("size") * _sample_extra_copy(F.lit(trial)))
        for trial in range(max(trials, 1))
    )
    trial_results = (
        lookup_join(doc_sizes, keyed_rates, "key")
        .groupBy(keyed_rates.columns)
        .agg(F.array(*extra_sizes).alias("extra_sizes"))
    )
    abs_errors = F.transform(
        "extra_sizes",
        lambda extra: F.abs(extra - F.col("rate") % 1 * F.col("source_size")),
    )
    best_trial = F.array_position(abs_errors, F.array_min(abs_errors)).cast("int") - 1
    return materialize(
        trial_results.select(*keyed_rates.columns, best_trial.alias("trial"))
    )


def _assign_weights_by_name(
    sources: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    keys = F.array(*(null_safe_join_key(F.lit(name)) for name in weights))
    weight_map = F.map_from_arrays(
        keys, F.lit([float(weight) for weight in weights.values()])
    )
    return sources.withColumn(
        "weight",
        F.coalesce(weight_map[null_safe_join_key(F.col("source"))], F.lit(0.0)),
    )


def _assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("number") - 1) % len(weights)).cast("int")
    ]
    numbered_sources = with_row_number(sources, ["source IS NULL", "source"], "number")
    return materialize(
        numbered_sources.select(*sources.columns, weight.alias("weight"))
    )


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget_share: float
) -> float:
    """Find the size per unit of weight by water-filling: raise it until uncapped sources use the remaining budget."""
    size_per_weight = 0.0
    while True:
        is_capped = size_cap <= F.col("weight") * size_per_weight
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            F.when(is_capped, size_cap).otherwise(0)
        )
        (estimate,) = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if estimate is None or estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = estimate
