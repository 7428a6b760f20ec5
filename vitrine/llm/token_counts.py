"""Per-document token counts, computed without generating token ids."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import with_text_features, broadcast_value
from vitrine.llm.frames import column, sanitize_text
from vitrine.llm.tokenizer import Tokenizer
from vitrine.llm.vocabulary import count_units, sum_over_units
from vitrine.session import materialize


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_bytes`` (UTF-8) and ``n_tokens`` under a ``tokenizer.json`` file.

    The pieces of each distinct pre-token are counted once in the whole corpus. That table is joined to the
    documents' pre-token frequencies, and the products are summed.

    Every input row gives one row, also if it is repeated or its id is null, and an empty table gives none.
    A null or empty text has no bytes and no tokens. Texts of any length count whole. Other columns are ignored.
    """
    tokenizer = Tokenizer(tokenizer_path)
    tokenizer.require_plain_added_tokens()
    tokenizer_bc = broadcast_value(docs.sparkSession, tokenizer)

    def pre_tokenize(texts: pa.Array) -> pa.LargeListArray:
        return tokenizer_bc.value.pre_tokens(texts)

    def count_subwords(pre_tokens: pa.Array) -> list:
        return [tokenizer_bc.value.count_pieces(pre_tokens)]

    texts_df = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    pre_token_counts = count_units(texts_df, pre_tokenize).select("unit", "occurrences")
    vocabulary = materialize(
        with_text_features(pre_token_counts, "unit", count_subwords, "n_tokens BIGINT")
    )
    with_byte_counts = texts_df.withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    return sum_over_units(
        with_byte_counts, pre_tokenize, vocabulary, ["n_tokens"]
    ).withColumnRenamed("id", id_col)
