"""Word-level language identification, aggregated per document, with support for code-switched text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.batches import (
    with_text_features,
    enumerate_runs,
    lengths_to_offsets,
    broadcast_value,
    split_words,
)
from vitrine.llm.crf import WordCrf
from vitrine.llm.frames import column, sanitize_text
from vitrine.operators.joins import lookup_join
from vitrine.session import materialize

UNDETERMINED = "und"

# Mean number of words before the training text switches to another document.
_MEAN_RUN_WORDS = 16

# Task memory scales with words times languages, so the slice size shrinks as the number of languages grows.
_SLICE_BYTES_TIMES_LANGUAGES = 12 * 1024**2


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained CRF and its sorted language labels. ``crf`` is None if there are no languages."""

    languages: tuple[str, ...]
    crf: WordCrf | None


def train_language_identifier(
    labelled_docs: DataFrame,
    max_documents: int = 2000,
    excerpt_chars: int = 1500,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Fit a `WordCrf` on a bounded sample of monolingual documents.

    The sample contains up to ``max_documents`` distinct texts, with an equal quota per language, each limited to an
    excerpt of ``excerpt_chars``. Texts and excerpts are selected by text hash, so training is deterministic. Short
    runs of words are shuffled together to produce synthetic code-switched text with a known label for every word.

    Rows with a null language or no letters are dropped, and the rest are deduplicated. If no rows remain, the
    identifier has no languages. Other columns are ignored.
    """
    sample = _sample_training_data(
        labelled_docs, max_documents, excerpt_chars, text_col, lang_col
    )
    words = split_words(sample["excerpt"].combine_chunks())
    if not len(words.values):
        return LanguageIdentifier((), None)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    doc_ids, positions = enumerate_runs(words.value_lengths().to_numpy())
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(
        (positions == 0) | (rng.random(len(positions)) < 1 / _MEAN_RUN_WORDS)
    )
    shuffled_indices = np.argsort(
        rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable"
    )
    crf = WordCrf.fit(
        words.values.take(shuffled_indices),
        labels[doc_ids[shuffled_indices]],
        len(languages),
    )
    return LanguageIdentifier(tuple(languages), crf)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add language predictions based only on the text, replacing existing columns with the same names.

    * ``lang_pred``: the language with the highest expected word count; ties go to the first in code point order
    * ``score``: that language's expected fraction of the words containing a letter, from 0 to 1
    * ``spans``: runs of words with the same most likely ``lang``, with ``first_word`` (0-based) and ``n_words``

    Null texts and texts without letters are `UNDETERMINED`, with score 0 and no spans, as are all texts if the
    identifier has no languages. Long texts are labelled in full as a single sequence. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input produces empty output.
    """
    model = broadcast_value(docs.sparkSession, identifier)
    columns = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<lang: STRING, first_word: BIGINT, n_words: BIGINT>>"
    slice_bytes = _SLICE_BYTES_TIMES_LANGUAGES // max(len(identifier.languages), 4)
    return with_text_features(
        docs,
        text_col,
        lambda texts: _predict_languages(model.value, texts),
        columns,
        slice_bytes,
    )


def _sample_training_data(
    docs: DataFrame,
    max_documents: int,
    excerpt_chars: int,
    text_col: str,
    lang_col: str,
) -> pa.Table:
    text_df = docs.select(
        column(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    valid_df = text_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    lang_counts = materialize(
        hashed_df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    quota = max(max_documents // max(lang_counts.count(), 1), 1)
    # Prefilter to about twice the quota to avoid shuffling or sorting all rows of a large language.
    is_sampled = F.col("draw") / 2.0**63 * F.col("texts") < 2 * quota + 20
    sample_df = lookup_join(hashed_df, lang_counts, "lang", "inner").where(is_sampled)
    start = (
        F.col("draw") % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)) + 1
    )
    excerpts = sample_df.select(
        "lang",
        "draw",
        F.substring("text", start.cast("int"), excerpt_chars).alias("excerpt"),
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = (
        excerpts.distinct().withColumn("turn", row_number).where(F.col("turn") <= quota)
    )
    return ranked_df.orderBy("turn", "lang").limit(max_documents).toArrow()


def _predict_languages(identifier: LanguageIdentifier, texts: pa.Array) -> list:
    words = split_words(texts)
    if identifier.crf is None or not len(words.values):
        return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
    lengths = words.value_lengths().to_numpy()
    marginals, has_letter = identifier.crf.marginals(words.values, lengths)
    doc_ids, positions = enumerate_runs(lengths)
    expected_counts = np.array(
        [np.bincount(doc_ids, probs * has_letter, len(texts)) for probs in marginals.T]
    )
    totals = expected_counts.sum(axis=0)
    languages = pa.array([*identifier.languages, UNDETERMINED])
    predictions = np.where(
        totals > 0, expected_counts.argmax(axis=0), len(identifier.languages)
    )

    labels = marginals.argmax(axis=1)
    span_starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
    span_lengths = np.diff(span_starts, append=len(labels))
    is_determined = totals[doc_ids[span_starts]] > 0
    span_starts = span_starts[is_determined]
    span_lengths = span_lengths[is_determined]
    spans = pa.StructArray.from_arrays(
        [languages.take(labels[span_starts]), positions[span_starts], span_lengths],
        ["lang", "first_word", "n_words"],
    )
    span_offsets = lengths_to_offsets(
        np.bincount(doc_ids[span_starts], minlength=len(texts))
    )
    scores = expected_counts.max(axis=0) / np.where(totals > 0, totals, 1)
    return [
        languages.take(predictions),
        scores,
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
