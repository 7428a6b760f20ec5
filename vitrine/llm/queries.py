"""Run each corpus operator with production settings on a data directory's ``documents`` or ``embeddings`` table.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import licenses, mixing, simhash, token_files
from vitrine.llm.language_id import identify_languages, train_language_identifier
from vitrine.llm.lm_scoring import PieceModel, score_documents
from vitrine.llm.packing import pack_documents
from vitrine.llm.quality import assess_quality
from vitrine.llm.similarity_search import nearest_neighbours
from vitrine.llm.token_counts import count_tokens
from vitrine.session import materialize, new_scratch_path
from vitrine.sources.tables import read_table_with_inferred_schema

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3

# Phrases that indicate a licence anywhere in a document, mapped to their labels.
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    embeddings = read_table_with_inferred_schema(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence ``labels``, and separately report the positions of `LICENSE_PHRASES` matches."""
    phrase_templates = [
        licenses.Template(phrase, label, phrase)
        for phrase, label in LICENSE_PHRASES.items()
    ]
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scanned_docs = licenses.scan_licenses(
        docs, [*phrase_templates, *licenses.standard_templates()]
    )
    phrase_matches = F.filter(
        "matches", lambda match: match["template"].isin(list(LICENSE_PHRASES))
    )
    return scanned_docs.withColumn("phrases", phrase_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.first_word) AS first_word",
        "array_max(phrases.first_word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "coverage AS score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3, and report the words sampled per document as ``taken``."""
    sizes = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )
    mixed = mixing.mix_sources(
        sizes,
        SOURCE_WEIGHTS,
        max_repeats=MAX_REPEATS,
        size=F.col("size"),
        keep_skipped=True,
    )
    return mixed.groupBy("doc_id", "size", "source_size", "target").agg(
        F.expr("sum(IF(copy IS NULL, 0, size)) AS taken"),
        F.expr("count(copy) AS copies"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash ``fingerprint`` and the minimum id in its near-duplicate connected component."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", simhash.fingerprint_as_hex(F.col("fingerprint"))
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the training sequence length."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_LENGTH)


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``output_dir`` (a scratch directory by default), and return their index with checksums."""
    output_dir = output_dir or new_scratch_path(spark)
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_file, EOS_TOKEN_ID
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    identifier = train_language_identifier(docs.where(~F.col("held_out")))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences, and return each piece's position and token id checksum."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_file, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, ``kept`` flag and reference distances."""
    assessed_docs = assess_quality(
        read_documents(spark, data_dir).select("doc_id", "text", "lang")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed_docs.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score documents by log10 probability under a subword model, with a fifth ``held_out`` from adaptation."""
    model = PieceModel.from_sentencepiece(
        tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return score_documents(
        read_documents(spark, data_dir), model, is_training=~_in_fold(1, 5)
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return read_table_with_inferred_schema(spark, data_dir, "documents")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the local path of a tokenizer file on the driver."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in ``fold``, using the CRC-32 of its id as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
