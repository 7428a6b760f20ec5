"""Tests for source mixing: per-source target sizes and per-document copy counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import odd_rows, split_ascii_words
from tests.support import assert_rows_equal, get_physical_plan, table
from vitrine.llm import queries
from vitrine.llm.mixing import mix_sources, compute_source_rates


def expected_sizes_and_targets(rows):
    """Compute source sizes, then find targets by bisection, cycling weights 1, 2, 3 with at most three repeats."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_ascii_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    low, high = 0.0, float(sizes.total())
    for _ in range(100):
        mid = (low + high) / 2
        targets = {
            source: min(3.0 * sizes[source], mid * (i % 3 + 1))
            for i, source in enumerate(sorted_sources)
        }
        low, high = (mid, high) if sum(targets.values()) < sizes.total() else (low, mid)
    return sizes, targets


def test_redistributes_excess_from_capped_sources(spark):
    sizes_df = table(
        spark,
        "source STRING, n INT",
        [("a", 10), ("b", 140), (None, 800), ("unlisted", 50), ("e", None)],
    )
    rates_df = compute_source_rates(
        sizes_df, {"a": 1, "b": 1, None: 1, "e": 5}, size=F.col("n")
    ).select("source", "target", "rate")
    expected = [
        ("a", 30.0, 3.0),
        ("b", 420.0, 3.0),
        (None, 550.0, 550 / 800),
        ("unlisted", 0.0, 0.0),
        ("e", 0.0, 0.0),
    ]
    assert_rows_equal(rates_df, expected)


def test_extra_copy_probability_matches_fractional_part_of_rate(spark):
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "IF(id < 20000, 'hot', 'rare') AS source"
    )
    mixed_df = mix_sources(docs, {"hot": 5, "rare": 3}, size=F.lit(1), trials=1)
    copy_counts = {
        (source, copy): count
        for source, copy, count in mixed_df.groupBy("source", "copy").count().collect()
    }
    assert copy_counts.pop(("rare", 0)) == copy_counts.pop(("rare", 1)) == 4000
    assert copy_counts == {
        ("hot", 0): pytest.approx(15_000, abs=250),
        ("rare", 2): pytest.approx(1000, abs=110),
    }


@pytest.mark.usefixtures("as_if_large")
def test_mixing_edge_case_rows_avoids_python_udfs_and_is_order_independent(
    odd_docs, written_plans
):
    mixed_df = mix_sources(odd_docs, [1, 2, 3], keep_skipped=True)
    assert not any(
        engine in plan
        for plan in [*written_plans, get_physical_plan(mixed_df)]
        for engine in ("Python", "Arrow")
    )
    assert set(mixed_df.columns) == {*odd_docs.columns, "source_size", "target"}

    sizes, targets = expected_sizes_and_targets(odd_rows())
    per_doc_df = mixed_df.where("copy IS NULL OR copy = 0").select(
        "doc_id", "size", "source_size", "target"
    )
    assert_rows_equal(
        per_doc_df,
        [
            (doc_id, len(split_ascii_words(text)), sizes[source], targets[source])
            for doc_id, text, _, source in odd_rows()
        ],
    )
    repartitioned_df = mix_sources(odd_docs.repartition(2, "text"), [1, 2, 3])
    assert_rows_equal(
        repartitioned_df.select("doc_id", "copy"),
        mixed_df.select("doc_id", "copy").where("copy IS NOT NULL").collect(),
    )


def test_handles_empty_input_and_rejects_invalid_weights(no_docs):
    assert_rows_equal(mix_sources(no_docs, [1, 2]), [])
    for weights in ([], {"a": -1}):
        with pytest.raises(ValueError, match="weights"):
            mix_sources(no_docs, weights)


def test_sample_document_mix_meets_source_targets(spark, tiny_data, tiny_rows):
    sizes, targets = expected_sizes_and_targets(tiny_rows)
    rows_by_id = {
        row.doc_id: row for row in queries.source_mix(spark, tiny_data).collect()
    }
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    assert len(rows_by_id) == len(tiny_rows)
    for doc_id, text, _, source in tiny_rows:
        row, size, rate = (
            rows_by_id[doc_id],
            len(split_ascii_words(text)),
            targets[source] / sizes[source],
        )
        assert (row.size, row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (size * math.floor(rate), size * math.ceil(rate))
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
