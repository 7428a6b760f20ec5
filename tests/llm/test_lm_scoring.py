"""Tests that lattice sums match brute-force segmentation and that model adaptation improves held-out likelihood."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    get_fold,
    lower_ascii,
    odd_rows,
    split_ascii_words,
)
from tests.support import assert_rows_equal
from vitrine.llm import queries, vocabulary
from vitrine.llm.lattice import Lattice, PieceTrie
from vitrine.llm.lm_scoring import PieceModel, score_documents

PIECES = {
    " ": -2,
    "a": -1.5,
    "b": -2,
    " a": -2.5,
    "ab": -1,
    "aba": -3,
    " the": -2,
    "é": -4,
    "ca": -9,
}
MODEL = PieceModel.from_scores(
    {piece.encode(): score for piece, score in PIECES.items()}
)
LOG_PROBS = dict(zip(MODEL.pieces, MODEL.log_probs))


def segmentations(data):
    if not data:
        yield []
    for piece in (
        data[:length]
        for length in range(1, len(data) + 1)
        if data[:length] in LOG_PROBS
    ):
        yield from ([piece, *rest] for rest in segmentations(data[len(piece) :]))


def reference_model_score(model, text):
    words = pa.array(split_ascii_words(lower_ascii(text)), pa.string())
    log_likelihood = (
        Lattice(words, PieceTrie(model.pieces), model.log_probs).log_likelihoods().sum()
    )
    return float(log_likelihood + model.end_log_prob) / math.log(10)


def expected_baseline_rows(rows, is_training_doc):
    tokenized_docs = [
        (doc_id, [*split_ascii_words(lower_ascii(text)), None])
        for doc_id, text, _, _ in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, not is_training_doc(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.mark.parametrize("stretch_bytes", [2, 3, 64])
def test_likelihoods_and_expected_counts_sum_over_all_segmentations(
    monkeypatch, stretch_bytes
):
    monkeypatch.setattr("vitrine.llm.lattice.STRETCH_BYTES", stretch_bytes)
    word_counts = {"ababab": 3, "a": 1, "thebaba": 2, "éca😀": 1, "abaxabbacabéab": 5}
    lattice = Lattice(
        pa.array(list(word_counts)), PieceTrie(MODEL.pieces), MODEL.log_probs
    )
    likelihoods, piece_counts = [], Counter()
    for word, count in word_counts.items():
        paths = [
            (path, math.exp(sum(map(LOG_PROBS.get, path))))
            for path in segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            piece_counts.update(
                {
                    piece: path.count(piece) * count * weight / likelihoods[-1]
                    for piece in path
                }
            )
    assert np.allclose(lattice.log_likelihoods(), np.log(likelihoods))
    expected_counts = lattice.expected_counts(np.array(list(word_counts.values())))
    assert np.allclose(expected_counts, [piece_counts[piece] for piece in MODEL.pieces])


def test_very_long_word_does_not_underflow():
    expected = LOG_PROBS[b" "] + 1_000_000 * LOG_PROBS[b"x"] + MODEL.end_log_prob
    assert reference_model_score(MODEL, "x" * 1_000_000) == pytest.approx(
        expected / math.log(10)
    )


def test_chunking_long_words_preserves_results(monkeypatch):
    model = PieceModel.from_sentencepiece(
        queries.tokenizer_path(queries.PIECE_VOCABULARY)
    )
    rng = Random(3)
    alphabets = ["etaoinshr", "ab12+/", "-", "美術館の絵", "ноте"]
    words = pa.array(
        [
            "".join(rng.choices(alphabet, k=length))
            for alphabet in alphabets
            for length in (1, 62, 63, 900)
        ]
    )
    trie = PieceTrie(model.pieces)
    word_counts = np.arange(len(words))
    chunked = Lattice(words, trie, model.log_probs)
    monkeypatch.setattr("vitrine.llm.lattice.STRETCH_BYTES", 10_000)
    unchunked = Lattice(words, trie, model.log_probs)
    assert np.allclose(
        chunked.log_likelihoods(), unchunked.log_likelihoods(), rtol=1e-12
    )
    assert np.allclose(
        chunked.expected_counts(word_counts), unchunked.expected_counts(word_counts)
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_scores_match_reference_without_adaptation(odd_docs, monkeypatch):
    monkeypatch.setattr(vocabulary, "BROADCAST_BYTES", 1000)
    scored_df = score_documents(
        odd_docs, MODEL, F.col("doc_id") > 10, adaptation_passes=0
    )
    baseline_rows = expected_baseline_rows(
        odd_rows(), lambda doc_id: (doc_id or 0) > 10
    )
    assert_rows_equal(
        scored_df,
        [
            (*row, reference_model_score(MODEL, text))
            for row, (_, text, _, _) in zip(baseline_rows, odd_rows())
        ],
    )


def test_model_is_unchanged_without_training_data(spark, no_docs):
    rows = [(1, "ab ab", None, None)]
    scored_df = score_documents(
        documents(spark, rows), MODEL, F.lit(False), adaptation_passes=1
    )
    assert_rows_equal(
        scored_df, [(1, True, 3, 0, 0, 0.0, reference_model_score(MODEL, "ab ab"))]
    )
    assert_rows_equal(score_documents(no_docs, MODEL, adaptation_passes=1), [])


def test_adaptation_improves_held_out_likelihood(spark, tiny_data, tiny_rows):
    scored_rows = queries.document_likelihoods(spark, tiny_data).collect()
    assert_rows_equal(
        [row[:6] for row in scored_rows],
        expected_baseline_rows(tiny_rows, lambda doc_id: get_fold(doc_id, 5) != 1),
    )
    prior = PieceModel.from_sentencepiece(
        queries.tokenizer_path(queries.PIECE_VOCABULARY)
    )
    assert np.exp(prior.log_probs).sum() + math.exp(
        prior.end_log_prob
    ) == pytest.approx(1)
    held_out_text = " ".join(
        text for doc_id, text, _, _ in tiny_rows if get_fold(doc_id, 5) == 1
    )
    assert (
        0.8 * reference_model_score(prior, held_out_text)
        < sum(row.score for row in scored_rows if row.held_out)
        < 0
    )
