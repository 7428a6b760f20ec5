"""Encoding text in fragments matches the ``tokenizers`` library's output for the full text."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_clean_rows,
    reference_token_ids,
    odd_rows,
)
from tests.support import assert_rows_equal
from vitrine.llm import queries, tokenizer, vocabulary
from vitrine.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from vitrine.llm.token_counts import count_tokens
from vitrine.llm.tokenizer import Tokenizer

TEXT_FRAGMENTS = [
    *"ab.,'sZ7é漢😀 \n\t\r\x1f\x85\xa0\u0301\u1680\u2003’\u3000",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


@cache
def loaded(name):
    return Tokenizer(tokenizer_path(name))


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def write_modified_tokenizer(tmp_path, modify_config):
    config = json.loads(tokenizer_path(BYTE_TOKENIZER).read_text("utf-8"))
    modify_config(config)
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    return tmp_path / "tokenizer.json"


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
@example(texts=EDGE_CASE_TEXTS[1:])
def test_token_ids_and_counts_match_reference(name, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    assert encode_to_lists(loaded(name), texts) == expected
    pre_tokens = loaded(name).pre_tokens(pa.array(texts))
    assert [sum(loaded(name).count_pieces(row.values)) for row in pre_tokens] == list(
        map(len, expected)
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 2000)
    for _, text, _, _ in generate_clean_rows(6):
        assert encode_to_lists(loaded(BYTE_TOKENIZER), [text]) == [
            reference_token_ids(BYTE_TOKENIZER, text)
        ]


def test_encodes_full_text_when_splitting_would_change_tokens(tmp_path):
    path = write_modified_tokenizer(
        tmp_path, lambda config: config["pre_tokenizer"].update(add_prefix_space=True)
    )
    text = "One, two.\nThree"
    assert encode_to_lists(Tokenizer(path), [text]) == [
        tokenizers.Tokenizer.from_file(str(path)).encode(text).ids
    ]


def test_count_tokens_rejects_added_tokens_that_strip_whitespace(no_docs, tmp_path):
    path = write_modified_tokenizer(
        tmp_path, lambda config: config["added_tokens"][0].update(lstrip=True)
    )
    with pytest.raises(ValueError, match="literally"):
        count_tokens(no_docs, path)


@pytest.mark.usefixtures("as_if_large")
def test_counts_tokens_in_edge_case_rows_with_partially_broadcast_vocabulary(
    odd_docs, monkeypatch
):
    monkeypatch.setattr(vocabulary, "BROADCAST_BYTES", 400)
    expected = [
        (n, len((text or "").encode()), len(reference_token_ids(WORD_TOKENIZER, text)))
        for n, text, _, _ in odd_rows()
    ]
    assert_rows_equal(count_tokens(odd_docs, tokenizer_path(WORD_TOKENIZER)), expected)


def test_empty_input_returns_no_counts(no_docs):
    assert_rows_equal(count_tokens(no_docs, tokenizer_path(BYTE_TOKENIZER)), [])


def test_sample_document_token_counts_match_reference(spark, tiny_data, tiny_rows):
    counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(BYTE_TOKENIZER, text)))
        for doc_id, text, _, _ in tiny_rows
    ]
    assert_rows_equal(
        queries.document_token_counts(spark, tiny_data),
        [(*row, row[2] > 1024) for row in counts],
    )
