"""Batched subword segmentation using a suffix array.

The words in a batch are concatenated and the suffixes sorted. Two binary searches then find all
occurrences of a piece, each of which is a lattice edge between two positions. Edges are sorted by
end position and relaxed one position at a time, vectorized across all words.

For a unigram model this is the Viterbi algorithm. BPE has no path scores, but its output is the
unique path on which every adjacent pair of pieces is compatible, meaning that encoding the pair's
text alone yields the same two pieces. For BPE, the edge selected at each position is therefore the
one compatible with the edge selected at its start position.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shortlist.llm.arrays import (
    RaggedArray,
    mix_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from shortlist.llm.piece_model import PieceModel

# Maximum number of suffixes sorted at once. Each uses 4 bytes per character of the longest piece.
SECTION = 2**17

# Size of the BPE pair compatibility cache. Each slot holds the most recently inserted pair.
_VERDICT_SLOTS = 2**20

_LAST_CHARACTER = chr(0x10FFFF)

# In a unigram model, an unknown character gets the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class LatticeEdges(NamedTuple):
    """Piece occurrences as ``[start, end)`` character ranges in the concatenated batch."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def take(self, rows: np.ndarray | slice) -> LatticeEdges:
        """Return the edges selected by ``rows``."""
        return LatticeEdges(self.start[rows], self.end[rows], self.piece[rows])


class Segmenter:
    """Encodes normalized text to the same ids as the SentencePiece library."""

    def __init__(self, model: PieceModel) -> None:
        pieces = sorted(model.ids)
        self._model = model
        self._ids = np.array([model.ids[piece] for piece in pieces])
        self._lengths = np.array([len(piece) for piece in pieces])
        self._depth = int(self._lengths.max())
        self._first_suffixes = np.array(pieces)
        self._last_suffixes = np.strings.ljust(
            self._first_suffixes, self._depth, _LAST_CHARACTER
        )
        self._path_scores = model.scores.copy()
        self._path_scores[model.unknown] = (
            model.scores[self._ids].min() - _UNKNOWN_PENALTY
        )
        self._verdicts = np.full(_VERDICT_SLOTS, -1)

    def __call__(self, words: pa.Array) -> RaggedArray:
        text = RaggedArray.of_code_points(words)
        edges = self._edges(text)
        splits = _find_split_points(edges, len(text.values))
        best_edges = self._relax(edges, splits)

        on_path, is_split = np.zeros((2, len(text.values) + 1), bool)
        is_split[splits], frontier = True, splits[1:]
        while len(frontier):
            on_path[frontier] = True
            frontier = best_edges.start[frontier]
            frontier = frontier[~is_split[frontier]]
        path = best_edges.take(np.flatnonzero(on_path))
        return self._spell(path, text).joined(np.searchsorted(path.start, text.offsets))

    def _edges(self, text: RaggedArray) -> LatticeEdges:
        """Build the piece edges within each word, plus unknown edges for unmatched characters."""
        size = len(text.values)
        word_ids = np.append(text.owners, -1)
        matches = [
            self._occurrences(text.values, start) for start in range(0, size, SECTION)
        ]
        edges = LatticeEdges(*np.hstack([np.empty((3, 0), int), *matches]))
        edges = edges.take(
            word_ids[edges.start] == word_ids.take(edges.end - 1, mode="clip")
        )
        is_unknown = np.ones(size, bool)
        is_unknown[edges.start[edges.end - edges.start == 1]] = False
        unknown = np.flatnonzero(is_unknown)
        unknown_edges = [
            unknown,
            unknown + 1,
            np.full_like(unknown, self._model.unknown),
        ]
        return LatticeEdges(*np.hstack([edges, unknown_edges]))

    def _occurrences(self, code_points: np.ndarray, start: int) -> LatticeEdges:
        """Find all pieces starting in one chunk. Suffixes are truncated to the max piece length."""
        count = min(SECTION, len(code_points) - start)
        padded = np.pad(
            code_points[start : start + count + self._depth], (0, self._depth)
        )
        suffixes = np.ndarray(
            count, f"<U{self._depth}", padded, strides=(padded.itemsize,)
        )
        suffix_array = np.argsort(suffixes)
        suffixes = suffixes[suffix_array]
        lower_bounds = np.searchsorted(suffixes, self._first_suffixes)
        counts = np.searchsorted(suffixes, self._last_suffixes, "right") - lower_bounds
        starts = start + suffix_array[concat_ranges(lower_bounds, counts)]
        return LatticeEdges(
            starts, starts + self._lengths.repeat(counts), self._ids.repeat(counts)
        )

    def _relax(self, edges: LatticeEdges, splits: np.ndarray) -> LatticeEdges:
        """Return each position's incoming edge on the best path from the preceding split point."""
        depth = edges.end - splits[:-1].repeat(np.diff(splits))[edges.start]
        # Sort so that edges with the same end position are adjacent, longest first.
        sort_key = (
            (depth * (splits[-1] + 1) + edges.end) * (self._depth + 1)
            + edges.start
            - edges.end
        )
        edges = edges.take(np.argsort(sort_key))
        positions = np.arange(splits[-1] + 1)
        best_edges = LatticeEdges(
            positions.copy(), positions, np.full_like(positions, self._model.unknown)
        )
        best_scores = np.zeros(len(positions))
        # No edge ends at position 0, so it serves as the initial state of every sublattice.
        state_index = positions.copy()
        state_index[splits] = 0

        for bounds in pairwise(lengths_to_offsets(np.bincount(depth)[1:]).tolist()):
            candidates = edges.take(slice(*bounds))
            prev = state_index[candidates.start]
            if self._model.is_bpe:
                chosen = candidates.take(
                    self._stay_apart(best_edges.piece[prev], candidates.piece)
                )
            else:
                scores = best_scores[prev] + self._path_scores[candidates.piece]
                best = _argmax_per_group(scores, candidates.end)
                chosen, best_scores[candidates.end[best]] = (
                    candidates.take(best),
                    scores[best],
                )
            best_edges.start[chosen.end], best_edges.piece[chosen.end] = (
                chosen.start,
                chosen.piece,
            )
        return best_edges

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pairs for BPE compatibility. Each cache entry packs a pair and a result bit."""
        pairs, inverse = np.unique(left << 32 | right, return_inverse=True)
        slots = mix_hashes(pairs.astype(np.uint64)) % len(self._verdicts)
        entries = self._verdicts[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        results = map(
            self._model.stays_apart, *np.stack(np.divmod(pairs[misses], 2**32)).tolist()
        )
        entries[misses] = pairs[misses] << 1 | np.fromiter(results, bool, len(misses))
        self._verdicts[slots[misses]] = entries[misses]
        return entries[inverse] % 2 == 1

    def _spell(self, path: LatticeEdges, text: RaggedArray) -> RaggedArray:
        """Return each edge's ids. Unknown characters use byte fallback, or else one id per run."""
        is_unknown = path.piece == self._model.unknown
        pieces = path.piece.astype(np.int32)
        if self._model.byte_ids is None:
            continues_run = (
                is_unknown & np.roll(is_unknown, 1) & ~np.isin(path.start, text.starts)
            )
            return RaggedArray.of_lengths(pieces[~continues_run], ~continues_run)
        unknown_chars = map(chr, text.values[path.start[is_unknown]].tolist())
        utf8_bytes = RaggedArray.of_bytes(pa.array(unknown_chars, pa.string()))
        counts = np.ones(len(pieces), int)
        counts[is_unknown] = utf8_bytes.lengths
        ids = pieces.repeat(counts)
        ids[is_unknown.repeat(counts)] = self._model.byte_ids[utf8_bytes.values]
        return RaggedArray.of_lengths(ids, counts)


def _find_split_points(edges: LatticeEdges, size: int) -> np.ndarray:
    """Return the positions no edge crosses, which split the lattice into independent parts."""
    entering, leaving = (
        np.bincount(pos, minlength=size + 1) for pos in (edges.start + 1, edges.end)
    )
    return np.flatnonzero(np.cumsum(entering - leaving) == 0)


def _argmax_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each group. ``groups`` must be sorted ascending."""
    return np.lexsort((-values, groups))[np.diff(groups, prepend=-1) > 0]
