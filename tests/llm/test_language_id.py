"""Tests for exact CRF inference and for language identification on held-out and code-switched text."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LANGUAGES,
    generate_clean_rows,
    documents,
    get_fold,
    odd_rows,
    generate_prose,
)
from tests.support import assert_rows_equal, get_physical_plan
from vitrine.llm import queries
from vitrine.llm.crf import WordCrf, forward_backward
from vitrine.llm.language_id import identify_languages, train_language_identifier
from vitrine.sources.tables import table_path


@pytest.fixture(scope="module")
def identifier(odd_docs):
    return train_language_identifier(odd_docs)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    potentials = rng.random((4, 3))
    transitions = rng.random((3, 3))
    word_ids = rng.integers(4, size=lengths.sum())
    expected = []
    for chain in filter(len, np.split(word_ids, np.cumsum(lengths))):
        weights = np.zeros((len(chain), 3))
        for labels in map(list, product(range(3), repeat=len(chain))):
            weight = (
                potentials[chain, labels].prod()
                * transitions[labels[:-1], labels[1:]].prod()
            )
            weights[range(len(chain)), labels] += weight
        expected.append(weights / weights[0].sum())
    assert np.allclose(
        forward_backward(potentials, word_ids, lengths, transitions)[1],
        np.concatenate(expected),
    )


def test_learned_transitions_disambiguate_words():
    crf = WordCrf.fit(
        pa.array(["start", "same", "same"] * 40),
        np.array([0, 1, 2] * 40),
        label_count=3,
    )
    marginals, _ = crf.marginals(pa.array(["start", "same", "same"]), np.array([3]))
    assert np.allclose(marginals, np.eye(3), atol=0.05)


def test_splits_code_switched_text_at_language_boundaries(spark, identifier):
    rng = Random(5)
    segments = [("north", 30), ("south", 12), ("east", 8), ("north", 10)]
    text = " ".join(
        generate_prose(rng, language, num_words) for language, num_words in segments
    )
    row = identify_languages(
        documents(spark, [(1, text, "east", None)]), identifier
    ).first()
    assert (row.lang_pred, row.score) == ("north", pytest.approx(2 / 3, abs=0.03))
    assert row.spans == [
        ("north", 0, 30),
        ("south", 30, 12),
        ("east", 42, 8),
        ("north", 50, 10),
    ]


def test_assigns_language_to_edge_case_rows_iff_text_has_letters(odd_docs, identifier):
    identified_df = identify_languages(odd_docs, identifier)
    assert set(identified_df.columns) == {*odd_docs.columns, "lang_pred", "spans"}
    assert "Exchange" not in get_physical_plan(identified_df)
    rows = identified_df.collect()
    assert len(rows) == len(odd_rows())
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
        elif row.text.count(" ") > 50:
            assert (row.lang_pred, row.score) == (row.lang, pytest.approx(1, abs=0.02))
        else:
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1


def test_small_sample_covers_rare_languages_and_ignores_row_order_and_duplicates(spark):
    rows = [row for row in generate_clean_rows(300) if row[2] == "north" or row[0] < 3]
    first, second = (
        train_language_identifier(
            documents(spark, input_rows), max_documents=12, excerpt_chars=400
        )
        for input_rows in (rows, [*rows[::-1], *[rows[0]] * 50])
    )
    assert first.languages == tuple(sorted(LANGUAGES))
    assert np.array_equal(first.crf.weights, second.crf.weights)


def test_predicts_undetermined_without_training_data(odd_docs, no_docs, identifier):
    untrained = train_language_identifier(no_docs)
    assert_rows_equal(
        identify_languages(odd_docs, untrained).select("lang_pred", "score").distinct(),
        [("und", 0.0)],
    )
    assert_rows_equal(identify_languages(no_docs, identifier), [])


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tiny_data, tiny_rows, tmp_path
):
    held_out = {
        doc_id: lang for doc_id, _, lang, _ in tiny_rows if get_fold(doc_id, 4) == 2
    }
    masked_lang = F.when(F.col("doc_id").isin(list(held_out)), "secret").otherwise(
        F.col("lang")
    )
    docs = queries.read_documents(spark, tiny_data).withColumn("lang", masked_lang)
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    predicted = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    assert predicted.keys() == held_out.keys()
    assert len(predicted.items() & held_out.items()) >= 0.98 * len(held_out)
