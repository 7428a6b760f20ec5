"""Subword segmentation lattice over a vocabulary of pieces, vectorized across words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.batches import count_runs_longer_than, get_text_buffers

# Sentinel prepended to each word. This byte never occurs in UTF-8, so no piece can span it.
WORD_SEPARATOR = b"\xff"

# Longer words, such as paragraphs in scripts without spaces, are processed in chunks of about this many bytes.
STRETCH_BYTES = 64


class PieceTrie:
    """A byte trie for matching vocabulary pieces. The root is node 0, and edge ``n`` points to node ``n + 1``."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.no_piece = len(pieces)
        self._edges = pa.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(
            len(prefixes), self.no_piece, np.min_scalar_type(self.no_piece)
        )
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def pieces_ending(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix whose row ``n - 1`` holds the ID of the n-byte piece ending at each byte, or ``no_piece``."""
        rows = []
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(ends):
            edges = (
                pc.index_in(nodes * 256 + data[ends], self._edges)
                .fill_null(-1)
                .to_numpy()
            )
            ends = ends[edges >= 0]
            nodes = edges[edges >= 0].astype(np.int64) + 1
            rows.append(np.full(len(data), self.no_piece, self._piece_at.dtype))
            rows[-1][ends] = self._piece_at[nodes]
            has_next = ends + 1 < len(data)
            ends, nodes = ends[has_next] + 1, nodes[has_next]
        return np.array(rows)


class Lattice:
    """All segmentations of a batch of words, each given a leading space, weighted by natural-log piece probabilities.

    The vocabulary must contain every single-byte piece. A position that no piece spans is a boundary in every
    segmentation, so long words are chunked at such positions and their probability is exactly the product of the
    chunk probabilities. Each dynamic programming step processes the same byte position in all chunks.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probs: np.ndarray) -> None:
        data, offsets = get_text_buffers(
            pc.binary_join_element_wise(WORD_SEPARATOR, words.cast(pa.binary()), b" ")
        )
        pieces = trie.pieces_ending(data)
        split_points = _find_split_points(pieces != trie.no_piece, offsets)
        # Like a word, each chunk starts with a sentinel position at which no piece ends.
        self._pieces = np.insert(pieces, split_points, trie.no_piece, axis=-1)
        starts = np.sort(np.concatenate([offsets, split_points]))
        chunk_offsets = starts + np.searchsorted(split_points, starts)
        chunk_sizes = np.diff(chunk_offsets)
        self._owners = np.searchsorted(offsets, starts[:-1], "right") - 1
        self._barriers = chunk_offsets[:-1][np.argsort(-chunk_sizes, kind="stable")]
        self._last_bytes = chunk_offsets[1:] - 1
        self._active = count_runs_longer_than(chunk_sizes)
        self._log_probs = np.append(log_probs, -np.inf)

        # Forward pass: the log-probability of each chunk prefix, marginalized over its segmentations.
        self._forward = np.zeros(chunk_offsets[-1])
        for ends, _, _, path_scores in self._steps(range(1, len(self._active))):
            max_scores = path_scores.max(axis=0)
            self._forward[ends] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over all segmentations."""
        return np.bincount(self._owners, self._forward[self._last_bytes])

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies."""
        counts = np.zeros(len(self._log_probs))
        node_counts = np.zeros(len(self._forward))
        node_counts[self._last_bytes] = word_counts[self._owners]
        for ends, prev_ends, pieces, path_scores in self._steps(
            range(len(self._active) - 1, 0, -1)
        ):
            edge_counts = node_counts[ends] * np.exp(path_scores - self._forward[ends])
            node_counts[prev_ends] += edge_counts
            np.add.at(counts, pieces.ravel(), edge_counts.ravel())
        return counts[:-1]

    def _steps(self, positions: range) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each chunk position's byte indices and, per piece length, predecessors, piece IDs and path scores."""
        lengths = np.arange(1, len(self._pieces) + 1)[:, None]
        for position in positions:
            ends = self._barriers[: self._active[position]] + position
            prev_ends = ends - lengths[:position]
            pieces = self._pieces[:position].take(ends, axis=1).astype(np.intp)
            yield ends, prev_ends, pieces, self._forward[prev_ends] + self._log_probs[
                pieces
            ]


def _find_split_points(has_piece: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find the first boundary that no piece spans in each `STRETCH_BYTES` block, skipping each word's first block."""
    is_boundary = np.ones(offsets[-1], bool)
    for shift in range(len(has_piece) - 1):
        is_boundary[: len(is_boundary) - shift] &= ~has_piece[shift + 1 :, shift:].any(
            axis=0
        )
    boundaries = np.flatnonzero(is_boundary)
    word_starts = np.repeat(offsets[:-1], np.diff(offsets))[boundaries]
    block_starts = boundaries - (boundaries - word_starts) % STRETCH_BYTES
    return boundaries[
        (block_starts > word_starts) & (np.diff(block_starts, prepend=-1) > 0)
    ]
