"""Batch tokenization using a Hugging Face ``tokenizers`` file.

A few frequent words make up most of a corpus, so texts are split into fragments at boundaries where the
tokenizer would split them anyway. Results are cached per worker, and only cache misses are passed to the library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from vitrine.llm.batches import array_from_buffers, lengths_to_offsets, get_text_buffers

MEMO_BYTES = 40 * 1024**2

# Covers every kind of split point and word, to check whether splitting changes a tokenizer's output.
_PROBE_TEXT = "It's one, TWO! So... x.y,z a#b$c%d&e*f+g-h/i\"j 1.5 été.\nNext\n\n  (camelCase)k(.\n a\u00a0  b \n"

# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530


class Tokenizer:
    """A ``tokenizer.json`` file, used without truncation, padding or added begin and end tokens.

    The strings of special tokens stand for those tokens, as is the library's default. The file is read where
    the object is made and travels with it, so executors don't need it.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text("utf-8")
        self._added = json.loads(self._definition).get("added_tokens", [])
        self.largest_id = max(self._load().get_vocab().values())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        if self._allows_cuts:
            encoded = _apply_per_fragment(texts, self._id_memo)
        else:
            encoded = _lists(self._encode, texts.to_pylist(), pa.uint32())
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def pre_tokens(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into the pre-tokens the model encodes independently. Special tokens become empty strings."""
        if self._allows_cuts:
            return _apply_per_fragment(texts, self._pre_token_memo)
        return _lists(self._pre_tokenize, texts.to_pylist(), pa.string())

    def count_pieces(self, pre_tokens: pa.Array) -> list[int]:
        """Return the number of subword tokens in each of the `pre_tokens`."""
        tokenize = self._library.model.tokenize
        return [
            len(tokenize(pre_token)) if pre_token else 1
            for pre_token in pre_tokens.to_pylist()
        ]

    def require_plain_added_tokens(self) -> None:
        """Raise ValueError for added tokens with context-dependent matching, which `pre_tokens` doesn't support."""
        for token in self._added:
            if any(
                token.get(option)
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            ):
                raise ValueError(
                    f"the added token {token['content']!r} isn't matched literally"
                )

    def _load(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        return self._load()

    @cached_property
    def _id_memo(self) -> _ArrowListCache:
        return _ArrowListCache(self._encode_fragments)

    @cached_property
    def _pre_token_memo(self) -> _ArrowListCache:
        return _ArrowListCache(self._pre_tokenize_fragments)

    @cached_property
    def _allows_cuts(self) -> bool:
        samples = [
            _PROBE_TEXT,
            *("a{0}, b  {0}  c".format(token["content"]) for token in self._added),
        ]
        return _apply_per_fragment(
            pa.array(samples), self._id_memo
        ).to_pylist() == list(map(self._encode, samples))

    @cached_property
    def _added_token(self) -> re.Pattern[str]:
        longest_first = sorted(
            (token["content"] for token in self._added), key=len, reverse=True
        )
        return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    @cached_property
    def _plain_pre_token(self) -> Callable[[str], str | None]:
        """Fast path mapping a single-word fragment to its pre-token, which avoids most of the library's overhead.

        Each letter's pre-tokenized form is precomputed. A word qualifies if none of its letters causes a split.
        """

        def to_pre_token_form(text: str) -> str:
            return "".join(self._pre_tokenize(text))

        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        safe_letters = [
            x
            for x in letters
            if self._pre_tokenize(f"a{x}{x}a")
            == [
                to_pre_token_form("a")
                + 2 * to_pre_token_form(x)
                + to_pre_token_form("a")
            ]
        ]
        char_map = str.maketrans(
            {
                " ": to_pre_token_form(" a").removesuffix(to_pre_token_form("a")),
                **{x: to_pre_token_form(x) for x in safe_letters},
            }
        )
        is_plain_word = re.compile(
            f" ?[{''.join(safe_letters)}]+" if safe_letters else "(?!)"
        ).fullmatch
        return lambda fragment: (
            fragment.translate(char_map) if is_plain_word(fragment) else None
        )

    def _encode_fragments(self, fragments: list[str]) -> pa.LargeListArray:
        fast_pre_tokenize = self._plain_pre_token
        tokenize = self._library.model.tokenize

        def encode(fragment: str) -> list[int]:
            return (
                [token.id for token in tokenize(word)]
                if (word := fast_pre_tokenize(fragment))
                else self._encode(fragment)
            )

        return _lists(encode, fragments, pa.uint32())

    def _pre_tokenize_fragments(self, fragments: list[str]) -> pa.LargeListArray:
        def pre_tokenize(fragment: str) -> list[str]:
            return (
                [word]
                if (word := self._plain_pre_token(fragment))
                else self._pre_tokenize(fragment)
            )

        return _lists(pre_tokenize, fragments, pa.string())

    def _encode(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _pre_tokenize(self, text: str) -> list[str]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        segments = self._added_token.split(text)
        pre_tokens = [""] * (len(segments) - 1)
        for segment in filter(None, segments):
            normalized = normalizer.normalize_str(segment) if normalizer else segment
            parts = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer
                else [(normalized, None)]
            )
            pre_tokens += [part for part, _ in parts if part]
        return pre_tokens


def ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive offsets into binary values of little-endian unsigned 32-bit integers."""
    return array_from_buffers(ids.astype("<u4", copy=False), offsets, pa.large_binary())


class _ArrowListCache:
    """Memoizes a string-to-list function in Arrow arrays, limited to approximately `MEMO_BYTES`."""

    def __init__(self, compute: Callable[[list[str]], pa.LargeListArray]) -> None:
        self._compute = compute
        self._keys = pa.array([], pa.large_string())
        self._lists = compute([])

    def look_up(self, distinct: pa.Array) -> pa.LargeListArray:
        if self._keys.nbytes + self._lists.nbytes > MEMO_BYTES:
            # Evict the newer half, since the keys seen first tend to be the most frequent.
            half = len(self._keys) // 2
            self._keys, self._lists = self._keys[:half], self._lists[:half]
        request_idx = pc.index_in(self._keys, distinct).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct), -1)
        cache_idx[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)
        missing_keys = distinct.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._keys) + np.arange(len(missing_keys))
        self._lists = pa.concat_arrays(
            [self._lists, self._compute(missing_keys.to_pylist())]
        )
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        return self._lists.take(cache_idx)


def _lists(
    func: Callable[[str], list], texts: list[str], item_type: pa.DataType
) -> pa.LargeListArray:
    lengths, items = [], []
    for text in texts:
        items += (result := func(text))
        lengths.append(len(result))
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.array(lengths)), pa.array(items, item_type)
    )


def _apply_per_fragment(texts: pa.Array, cache: _ArrowListCache) -> pa.LargeListArray:
    """Split each text into fragments, look them up in the cache and concatenate the results per text."""
    data, offsets = get_text_buffers(texts)
    is_split_point = np.append(_find_split_points(data), True)
    is_split_point[offsets] = True
    split_points = np.flatnonzero(is_split_point)
    fragments = array_from_buffers(
        data, split_points, pa.large_string()
    ).dictionary_encode()
    results = cache.look_up(fragments.dictionary).take(fragments.indices)
    result_offsets = lengths_to_offsets(results.value_lengths().to_numpy())
    return pa.LargeListArray.from_arrays(
        result_offsets[np.searchsorted(split_points, offsets)], results.flatten()
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and line feeds that start a whitespace run, and common punctuation after A-Z or a-z."""
    previous, current = data[:-1], data[1:]
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    after_multibyte_space = np.zeros(len(previous), bool)
    after_multibyte_space[1:] = data[:-2] == 0xC2
    after_multibyte_space[2:] |= (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    is_split_point = np.zeros(len(data), bool)
    is_split_point[1:] = (
        ((current == ord(" ")) | (current == ord("\n")))
        & (previous > ord(" "))
        & ~after_multibyte_space
    )
    is_punctuation = (
        (current >= ord("!")) & (current <= ord("/")) & (current != ord("'"))
    )
    previous_lower = previous | 0x20
    is_split_point[1:] |= (
        is_punctuation & (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
    )
    return is_split_point
