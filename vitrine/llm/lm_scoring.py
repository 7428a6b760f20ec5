"""Score documents by their likelihood under a unigram subword language model.

The model emits pieces independently until it emits an end-of-sequence (EOS) token. A text's probability is the sum
over all of its segmentations. Pieces never span whitespace, so the sum factorizes over words, and the lattice of each
distinct word is evaluated only once for the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    OutputSchema,
    with_text_features,
    broadcast_value,
    split_words,
    text_slices,
)
from vitrine.llm.frames import column, sanitize_text
from vitrine.llm.lattice import WORD_SEPARATOR, Lattice, PieceTrie
from vitrine.llm.vocabulary import count_units, sum_over_units
from vitrine.session import materialize

# Total pseudo-count given to the vocabulary's original scores, so that no piece ends up with zero probability.
PRIOR_PIECES = 10_000

_UNTRAINED_END_PROBABILITY = 0.001
_LATTICE_BYTES = 256 * 1024


@dataclass(frozen=True)
class PieceModel:
    """Unigram model with natural log-probabilities for each piece and for EOS. The probabilities sum to 1."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray
    end_log_prob: float

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file, adding any missing single-byte pieces.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces, so they are
        converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = np.array([processor.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            scores = -np.log(10 + np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (
            processor.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> PieceModel:
        """Build a model by normalizing natural log-weights. Missing single-byte pieces get the minimum weight."""
        single_bytes = (
            bytes([byte]) for byte in range(256) if bytes([byte]) != WORD_SEPARATOR
        )
        scores = dict.fromkeys(single_bytes, min(scores.values(), default=0.0)) | scores
        log_weights = np.array(list(scores.values()))
        log_probs = (
            log_weights
            - np.logaddexp.reduce(log_weights)
            + math.log1p(-_UNTRAINED_END_PROBABILITY)
        )
        return cls(tuple(scores), log_probs, math.log(_UNTRAINED_END_PROBABILITY))


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    is_training: Column | None = None,
    adaptation_passes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Adapt the model to the documents where ``is_training`` is true, then score every document.

    By default all documents are used for training. Each of the ``adaptation_passes`` is one expectation-maximization
    iteration over the training words. The vocabulary is fixed, and zero passes leaves the original scores unchanged.
    Texts are lowercased (A-Z only) and split on ASCII whitespace; the tokens are the words plus EOS. Returns the id and:

    * ``held_out``: whether the document was excluded from training, including when ``is_training`` is null
    * ``n_tokens``, ``n_known``: the token count, and how many of those tokens occur in the training set
    * ``train_tokens``: the total number of training tokens
    * ``base_score``: the baseline log10 probability from training token counts with add-0.5 smoothing
    * ``score``: the log10 probability under the model, marginalized over all segmentations

    A null or empty text contains only EOS. Texts and words are never truncated. Each input row produces one output row
    and counts separately in training, even if it is a duplicate or has a null id. Empty input returns no rows. Other
    columns are ignored.
    """
    is_train = F.lit(True) if is_training is None else is_training.eqNullSafe(True)
    texts = docs.select(
        column(id_col).alias("id"),
        (~is_train).alias("held_out"),
        sanitize_text(text_col).alias("text"),
    )
    word_counts = materialize(count_units(texts, _lower_case_words, ~F.col("held_out")))
    training_words = word_counts.where("marked > 0")
    eos_count = texts.where(~F.col("held_out")).count()
    n_train_words, n_distinct_words = training_words.select(
        F.expr("coalesce(sum(marked), 0)"), F.count("*")
    ).first()
    trie = PieceTrie(model.pieces)
    adapted_model = model
    for _ in range(adaptation_passes):
        adapted_model = _reestimate(
            model,
            _expected_counts(training_words, trie, adapted_model.log_probs),
            eos_count,
        )
    broadcast_model = broadcast_value(
        docs.sparkSession, (trie, adapted_model.log_probs)
    )

    def compute_log_likelihoods(words: pa.Array) -> list:
        return [Lattice(words, *broadcast_model.value).log_likelihoods()]

    word_features = {
        "n_words": F.lit(1).cast("long"),
        "n_known": (F.col("marked") > 0).cast("long"),
        "log_counts": F.log10(F.col("marked") + 0.5),
    }
    scored_words = with_text_features(
        word_counts, "unit", compute_log_likelihoods, "log_prob DOUBLE", _LATTICE_BYTES
    )
    vocabulary = materialize(scored_words.withColumns(word_features).drop("marked"))
    doc_totals = sum_over_units(
        texts, _lower_case_words, vocabulary, [*word_features, "log_prob"]
    )

    n_tokens = F.col("n_words") + 1
    smoothed_total = (
        n_train_words + eos_count + 0.5 * (n_distinct_words + (eos_count > 0) + 1)
    )
    return doc_totals.select(
        F.col("id").alias(id_col),
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(eos_count > 0)).alias("n_known"),
        F.lit(n_train_words + eos_count).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + math.log10(eos_count + 0.5)
            - n_tokens * math.log10(smoothed_total)
        ).alias("base_score"),
        ((F.col("log_prob") + adapted_model.end_log_prob) / math.log(10)).alias(
            "score"
        ),
    )


def _lower_case_words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.ascii_lower(texts))


def _expected_counts(
    training_words: DataFrame, trie: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over the training words (E-step). Collects one row per piece to the driver."""
    broadcast_model = broadcast_value(training_words.sparkSession, (trie, log_probs))
    schema = OutputSchema("piece BIGINT, uses DOUBLE")

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value[1]))
        for batch in batches:
            for chunk in text_slices(batch["unit"], _LATTICE_BYTES):
                counts += Lattice(
                    batch["unit"][chunk], *broadcast_model.value
                ).expected_counts(batch["marked"][chunk].to_numpy())
        yield schema.batch(np.flatnonzero(counts), counts[counts > 0])

    partial_counts = training_words.select("unit", "marked").mapInArrow(
        count_pieces, schema.spark
    )
    piece_ids, counts = partial_counts.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(piece_ids.to_numpy(), counts.to_numpy(), len(log_probs))


def _reestimate(
    prior: PieceModel, piece_counts: np.ndarray, eos_count: int
) -> PieceModel:
    counts = np.append(piece_counts, eos_count) + PRIOR_PIECES * np.exp(
        np.append(prior.log_probs, prior.end_log_prob)
    )
    log_probs = np.log(counts / counts.sum())
    return replace(prior, log_probs=log_probs[:-1], end_log_prob=float(log_probs[-1]))
