"""Tests that packing preserves all tokens, splits only oversized documents and fills sequences efficiently."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpus import (
    token_ids_to_bytes,
    documents,
    reference_token_ids,
    odd_rows,
)
from tests.support import assert_rows_equal, get_physical_plan
from vitrine.llm import queries
from vitrine.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from vitrine.llm.queries import BYTE_TOKENIZER, tokenizer_path
from vitrine.session import materialize


def expected_pieces(rows, max_length):
    for doc_id, text, _, _ in rows:
        token_ids = [*reference_token_ids(BYTE_TOKENIZER, text), 2]
        ends = range(len(token_ids), 0, -max_length)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids_to_bytes(
                token_ids[start:end]
            )


def validate_contiguous_sequences(pieces, max_length):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= max_length
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.mark.parametrize("open_bins", [1, 3, 1000])
def test_bitset_bin_selection_matches_list_reference(open_bins):
    rng, packer, free_capacities = Random(open_bins), BestFitPacker(100, open_bins), []
    for size in (rng.randint(1, 100) for _ in range(2000)):
        free = min((free for free in free_capacities if free >= size), default=100)
        assert packer.place(size)[1] == 100 - free
        if free < 100:
            free_capacities.remove(free)
        free_capacities = sorted(filter(None, [*free_capacities, free - size]))[
            -open_bins:
        ]


def test_closes_fullest_bin_first():
    packer = BestFitPacker(capacity=10, open_bins=2)
    assert [packer.place(size) for size in (9, 6, 7, 1, 4)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
        (1, 6),
    ]


def test_packing_and_assembly_preserve_all_tokens_of_edge_case_rows(odd_docs):
    packed_df = pack_documents(
        odd_docs, tokenizer_path(BYTE_TOKENIZER), 64, end_id=2, open_bins=4
    )
    assert "Exchange" not in get_physical_plan(packed_df)
    materialized_df = materialize(packed_df)
    assert_rows_equal(
        materialized_df.drop("sequence_id", "offset"), expected_pieces(odd_rows(), 64)
    )
    sequences = validate_contiguous_sequences(materialized_df.collect(), 64)
    assert {
        row.sequence_id: (row.token_ids, row.offsets)
        for row in assemble_sequences(materialized_df).collect()
    } == {
        sequence_id: (
            b"".join(piece.token_ids for piece in pieces),
            [piece.offset for piece in pieces],
        )
        for sequence_id, pieces in sequences.items()
    }


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(i % 3, "word " * (i % 7), None, None) for i in range(30)]
    first, second = (
        pack_documents(
            documents(spark, input_rows).coalesce(1),
            tokenizer_path(BYTE_TOKENIZER),
            8,
            2,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert first == second


def test_empty_input_returns_no_pieces(no_docs):
    assert_rows_equal(pack_documents(no_docs, tokenizer_path(BYTE_TOKENIZER), 8, 2), [])


def test_sample_documents_pack_into_near_optimal_sequence_count(
    spark, tiny_data, tiny_rows
):
    pieces = queries.packed_pieces(spark, tiny_data).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(tiny_rows, 1024)
    ]
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    assert len(validate_contiguous_sequences(pieces, 1024)) <= 1.03 * math.ceil(
        sum(piece.length for piece in pieces) / 1024
    )
