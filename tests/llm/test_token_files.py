"""Token files contain exactly the documents' token IDs, in order, and can be read without Spark."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    odd_rows,
)
from tests.support import assert_rows_equal
from vitrine.llm import queries
from vitrine.llm.queries import WORD_TOKENIZER, tokenizer_path
from vitrine.llm.token_files import read_token_files, write_token_files


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_form_one_ordered_sequence_across_shards(
    spark, odd_docs, tmp_path
):
    output_dir = tmp_path / "with space"
    shards = sorted(
        write_token_files(
            odd_docs, str(output_dir), tokenizer_path(WORD_TOKENIZER), end_id=2
        ).collect()
    )
    # Simulate an orphaned file from a task whose executor was lost.
    (output_dir / "shard-000001-lost.tokens").write_bytes(b"\x07")
    stored = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )

    expected = [
        (doc_id, token_ids_to_bytes([*reference_token_ids(WORD_TOKENIZER, text), 2]))
        for doc_id, text, _, _ in odd_rows()
    ]
    assert_rows_equal([(row.doc_id, bytes(row.token_ids)) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        *sorted(n for n, _ in expected if n is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]

    assert len(shards) > 2
    memmaps = [
        np.memmap(output_dir / f"{shard.name}.tokens", "<u2", "r") for shard in shards
    ]
    assert token_ids_to_bytes(np.concatenate(memmaps)) == b"".join(
        row.token_ids for row in stored
    )
    for shard in shards:
        offsets = (
            np.memmap(output_dir / f"{shard.name}.offsets", "<u8", "r")[:-1]
            + shard.first_token
        )
        assert offsets.tolist() == [
            row.start
            for row in stored[shard.first_doc : shard.first_doc + shard.n_docs]
        ]


@pytest.mark.parametrize(
    ("end_id", "token_bytes", "ids"), [(None, 2, []), (70_000, 4, [70_000])]
)
def test_token_width_fits_max_id_and_empty_shards_are_allowed(
    spark, tmp_path, end_id, token_bytes, ids
):
    null_text_df = documents(spark, [(1, None, None, None)])
    manifest_df = write_token_files(
        null_text_df, str(tmp_path), tokenizer_path(WORD_TOKENIZER), end_id
    )
    assert manifest_df.first().token_bytes == token_bytes
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)),
        [(1, 0, len(ids), token_ids_to_bytes(ids))],
    )


def test_writes_empty_input_and_refuses_to_overwrite_completed_output(
    spark, no_docs, tmp_path
):
    write_token_files(no_docs, str(tmp_path), tokenizer_path(WORD_TOKENIZER))
    assert_rows_equal(read_token_files(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), tokenizer_path(WORD_TOKENIZER))


def test_sample_document_index_matches_reference(spark, tiny_data, tiny_rows):
    expected, offset = [], 0
    for doc_id, text, _, _ in sorted(tiny_rows):
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 2]
        expected.append((doc_id, offset, len(ids), zlib.crc32(token_ids_to_bytes(ids))))
        offset += len(ids)
    assert_rows_equal(queries.token_file_index(spark, tiny_data), expected)
