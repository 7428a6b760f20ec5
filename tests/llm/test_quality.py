"""Tests that quality counts match a reference and that filtering drops synthetic low-quality text but keeps prose."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LANGUAGES,
    generate_clean_rows,
    documents,
    odd_rows,
    generate_prose,
    split_ascii_words,
)
from tests.support import assert_rows_equal, evaluate, get_physical_plan
from vitrine.llm import queries
from vitrine.llm.quality import (
    QualityRules,
    assess_quality,
    jensen_shannon_distance,
    build_language_references,
)
from vitrine.session import materialize
from vitrine.sources.tables import read_table_with_inferred_schema

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_ascii_words(text)
    lines = [line for line in (text or "").split("\n") if split_ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_distributions(
    spark,
):
    pairs = [
        ([0.2, 0.8], [0.2, 0.8]),
        ([1.0, 0.0, 0.0], [0.0, 1.0, 0.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distance = jensen_shannon_distance(F.col("p"), F.col("q"))
    distances = evaluate(spark, "p ARRAY<DOUBLE>, q ARRAY<DOUBLE>", pairs, distance)
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_counts_match_reference_without_python_udfs(odd_docs, written_plans):
    assessed_df = assess_quality(odd_docs)
    assert not any(
        engine in plan
        for plan in [*written_plans, get_physical_plan(assessed_df)]
        for engine in ("Python", "Arrow")
    )
    assert set(assessed_df.columns) == {
        *odd_docs.columns,
        *COUNT_COLUMNS,
        "char_distance",
        "word_distance",
    }
    expected = [(doc_id, *reference_counts(text)) for doc_id, text, _, _ in odd_rows()]
    assert_rows_equal(
        assessed_df.select("doc_id", *COUNT_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_rejects_only_low_quality_texts_in_noisy_corpus(spark):
    rng = Random(2)
    words = generate_prose(rng, "north", 400).split()
    low_quality_texts = {
        "shouting": " ".join(words).upper(),
        "symbols": " ".join(f"{word}$$$" for word in words),
        "numbers": " ".join(f"{word} {rng.random()}" for word in words),
        "keywords": " ".join(
            word
            for word in words
            if word.lower().strip(".") not in LANGUAGES["north"][0].split()
        ),
    }
    clean_rows = [
        *generate_clean_rows(90),
        (90, generate_prose(rng, "south", 300), "north", "mislabelled"),
        (91, " ".join(words), None, ""),
    ]
    rows = [
        *clean_rows,
        *((-1, text, "north", kind) for kind, text in low_quality_texts.items()),
    ]
    rows += [(-1, low_quality_texts["shouting"], "north", "copies")] * 12
    assessed_df = assess_quality(materialize(documents(spark, rows)))
    assert_rows_equal(
        assessed_df.select("doc_id", "source", "kept"),
        [(doc_id, source, doc_id >= 0) for doc_id, _, _, source in rows],
    )


def test_applies_only_base_rules_at_exact_thresholds_without_references(spark, no_docs):
    unique_words = [f"w{i}" for i in range(60)]
    word_lists = [
        unique_words[:49],
        unique_words[:50],
        [*unique_words[:45], *unique_words[:15]],
        [*unique_words[:44], *unique_words[:15]],
    ]
    docs = documents(
        spark,
        [
            (doc_id, " ".join(words), "north", None)
            for doc_id, words in enumerate(word_lists)
        ],
    )
    assessed_df = assess_quality(
        docs, references=build_language_references(no_docs)
    ).select("doc_id", "kept", "word_distance")
    assert_rows_equal(
        assessed_df,
        [(0, False, None), (1, True, None), (2, True, None), (3, False, None)],
    )


def test_splits_text_only_once_when_result_is_filtered(no_docs):
    filtered_df = assess_quality(no_docs, QualityRules(min_words=0)).where("kept")
    assert get_physical_plan(filtered_df).count("split(regexp_replace(") == 1
    assert_rows_equal(filtered_df, [])


def test_quality_predictions_agree_with_sample_labels(spark, sample_data):
    assessed_df = materialize(queries.document_quality(spark, sample_data))
    texts = (
        queries.read_documents(spark, sample_data).select("doc_id", "text").collect()
    )
    assert_rows_equal(
        assessed_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in texts],
    )
    labelled_df = assessed_df.where("NOT base_failed").join(
        read_table_with_inferred_schema(spark, sample_data, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(INT(kept))")).collect()
    )
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.3
