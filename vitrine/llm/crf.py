"""A linear-chain conditional random field (CRF) for word labelling, vectorized across sequences."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.batches import (
    enumerate_runs,
    lengths_to_offsets,
    count_runs_longer_than,
    get_text_buffers,
    text_slices,
)

MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
MIN_LEXICON_COUNT = 3

_HASH_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_FEATURE_BYTES = 128 * 1024

_TRAINING_STEPS = 80
_CHAINS_PER_STEP = 128
_CHAIN_WORDS = 48
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class WordCrf:
    """A CRF with per-label weights for hashed n-grams, hashed affixes and lexicon words, plus transition weights."""

    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, words: pa.Array, labels: np.ndarray, label_count: int, seed: int = 0
    ) -> WordCrf:
        """Fit by maximum likelihood, using AdaGrad on random windows of one long labelled word sequence."""
        encoded = words.dictionary_encode()
        hashes = _NormalizedWords(encoded.dictionary).word_hashes()[
            encoded.indices.to_numpy()
        ]
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        lexicon = unique_hashes[counts >= MIN_LEXICON_COUNT]
        weights = np.zeros((label_count, 2**_HASH_BITS + len(lexicon)), np.float32)
        model = cls(lexicon, weights, np.zeros((label_count, label_count), np.float32))

        rng = np.random.default_rng(seed)
        length = min(_CHAIN_WORDS, len(words))
        parameters = (model.weights, model.transitions)
        rates = (_LEARNING_RATE, _TRANSITION_LEARNING_RATE)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(_TRAINING_STEPS):
            starts = rng.integers(len(words), size=(_CHAINS_PER_STEP, 1))
            indices = (starts + np.arange(length)).ravel() % len(words)
            gradients = model.gradients(
                words.take(indices), labels[indices], np.full(_CHAINS_PER_STEP, length)
            )
            for parameter, gradient, accumulator, rate in zip(
                parameters, gradients, accumulators, rates
            ):
                accumulator += gradient**2
                parameter += rate * gradient / np.sqrt(accumulator)
        return model

    def marginals(
        self, words: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return label probabilities and a has-letter flag for each word in the concatenated sequences."""
        encoded = words.dictionary_encode()
        potentials, has_letter = [], []
        for word_slice in text_slices(encoded.dictionary, _FEATURE_BYTES):
            normalized = _NormalizedWords(encoded.dictionary[word_slice])
            potentials.append(
                self._potentials(
                    *normalized.features(self.lexicon), len(normalized.has_letter)
                )
            )
            has_letter.append(normalized.has_letter)
        word_ids = encoded.indices.to_numpy()
        _, marginals = forward_backward(
            np.concatenate(potentials), word_ids, lengths, np.exp(self.transitions)
        )
        return marginals, np.concatenate(has_letter)[word_ids]

    def gradients(
        self, words: pa.Array, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for weights and transitions: observed minus expected counts."""
        word_ids, features = _NormalizedWords(words).features(self.lexicon)
        potentials = self._potentials(word_ids, features, len(words))
        transitions = np.exp(self.transitions)
        forward, marginals = forward_backward(
            potentials, np.arange(len(words)), lengths, transitions
        )
        one_hot = np.eye(len(transitions), dtype=np.float32)[labels]
        grads = [
            np.bincount(features, errors[word_ids], self.weights.shape[1])
            for errors in (one_hot - marginals).T
        ]
        current = np.flatnonzero(enumerate_runs(lengths)[1])
        expected = transitions * (
            forward[current - 1].T
            @ (marginals[current] / (forward[current - 1] @ transitions))
        )
        return (
            np.array(grads, np.float32),
            one_hot[current - 1].T @ one_hot[current] - expected,
        )

    def _potentials(
        self, word_ids: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        scores = np.array(
            [
                np.bincount(word_ids, weights[features], n_words)
                for weights in self.weights
            ],
            np.float32,
        )
        return np.exp(scores - scores.max(axis=0)).T


def forward_backward(
    potentials: np.ndarray,
    observations: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filtered (forward) and smoothed (marginal) label probabilities of each observation.

    ``observations`` are row indices into ``potentials``, concatenated from sequences of the given ``lengths``.
    ``transitions`` holds the potential of each pair of adjacent labels. Observations are packed by position,
    longest sequence first, so one matrix product advances all sequences. Each step is rescaled to avoid underflow.
    """
    batch_sizes = count_runs_longer_than(lengths)
    starts = lengths_to_offsets(batch_sizes)
    sequence_ids, positions = enumerate_runs(lengths)
    packed_indices = (
        starts[positions]
        + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
    )
    packed = np.empty_like(observations)
    packed[packed_indices] = observations
    emissions = np.ascontiguousarray(potentials).take(packed, axis=0)
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    sum_matrix = np.ones_like(transitions)
    blocks = list(zip([None, *starts.tolist()], starts.tolist(), batch_sizes.tolist()))
    for prev_start, start, count in blocks:
        block_emissions = emissions[start : start + count]
        prior = (
            1
            if prev_start is None
            else forward[prev_start : prev_start + count] @ transitions
        )
        block_emissions /= (prior * block_emissions) @ sum_matrix
        forward[start : start + count] = prior * block_emissions
    for prev_start, start, count in reversed(blocks[1:]):
        block = slice(start, start + count)
        backward[prev_start : prev_start + count] = (
            emissions[block] * backward[block]
        ) @ transitions.T
    backward *= forward
    return forward.take(packed_indices, axis=0), backward.take(packed_indices, axis=0)


class _NormalizedWords:
    """A flat code point array of words, each lowercased, stripped of non-letters and space-padded at both ends."""

    def __init__(self, words: pa.Array) -> None:
        data, _ = get_text_buffers(
            pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
        )
        code_points = _letter_table()[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        self.points = code_points[code_points > 0]
        self.firsts, self.lasts = np.flatnonzero(self.points == _SPACE).reshape(-1, 2).T
        self.has_letter = self.lasts - self.firsts > 1
        self.owners, self.places = enumerate_runs(self.lasts - self.firsts + 1)

    def word_hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each word."""
        terms = _mix_hash(_mix_hash(self.points) + self.places.astype(np.uint32))
        return np.add.reduceat(terms, self.firsts, dtype=np.uint32)

    def features(self, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and feature indices. Words without letters have no features."""
        lexicon_indices = (
            pc.index_in(self.word_hashes(), pa.array(lexicon)).fill_null(-1).to_numpy()
        )
        known_word_ids = np.flatnonzero((lexicon_indices >= 0) & self.has_letter)
        word_ids = [known_word_ids]
        features = [2**_HASH_BITS + lexicon_indices[known_word_ids]]
        is_letter = self.points != _SPACE
        window_hashes, all_letters = np.zeros_like(self.points), is_letter
        for width in range(1, MAX_AFFIX_LENGTH + 2):
            last_code_points = self.points[width - 1 :]
            window_hashes = _mix_hash(
                window_hashes[: len(last_code_points)] + last_code_points
            )
            # An affix is a window that includes one of the padding spaces.
            has_affix = (self.lasts - self.firsts >= width) & (width > 1)
            starts = [self.firsts[has_affix], self.lasts[has_affix] - width + 1]
            if width <= MAX_NGRAM_LENGTH:
                all_letters = all_letters[: len(window_hashes)] & is_letter[width - 1 :]
                starts.append(np.flatnonzero(all_letters))
            word_ids += [self.owners[indices] for indices in starts]
            features += [
                window_hashes[indices] >> (32 - _HASH_BITS) for indices in starts
            ]
        return np.concatenate(word_ids), np.concatenate(features)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ (values >> 15)) * _HASH_MULTIPLIER


@cache
def _letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to lowercase, space to itself and all other code points to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = [" ", *filter(str.isalpha, map(chr, range(len(table))))]
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
