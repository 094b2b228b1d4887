"""Cache token IDs per distinct word to avoid tokenizing every occurrence."""

from __future__ import annotations

from collections.abc import Callable, Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.llm.arrays import RaggedArray

# Larger slices contain a higher proportion of duplicate words.
SLICE_SIZE = 4 * 2**20

# The cache is cleared when its words and token IDs exceed this size.
MAX_CACHE_BYTES = 32 * 2**20

# Candidate word delimiters. Each one that is safe to split on reduces the number of distinct words.
BREAKS = " \n.,"

_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])


class WordCache:
    """Tokenizes texts using cached results of ``encode``, which maps each word to its token IDs.

    Each word includes its leading delimiter. The result matches encoding the full text, provided
    that no token spans a boundary produced by :func:`split`.
    """

    def __init__(
        self, encode: Callable[[pa.Array], RaggedArray], delimiters: str
    ) -> None:
        self._encode, self._breaks = encode, delimiters
        self._clear()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if self._words.nbytes + self._ids.values.nbytes > MAX_CACHE_BYTES:
            self._clear()
        words, text_offsets = split(texts, self._breaks)
        words = pc.dictionary_encode(words)
        cache_indices = self._entries(words.dictionary)
        return (
            self._ids.take(cache_indices)
            .take(words.indices.to_numpy())
            .joined(text_offsets)
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        match_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = self._ids.followed_by(self._encode(distinct_words.take(misses)))
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return cache_indices

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))


def split(texts: pa.Array, delimiters: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words, returned with each text's offset into it.

    A delimiter starts a new word if it is whitespace that does not follow other whitespace, or
    punctuation that follows an ASCII letter.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    is_delimiter = np.isin(np.arange(256), [*delimiters.encode()])
    positions = np.flatnonzero(is_delimiter[text_bytes.values])
    current, prev1, prev2, prev3 = (
        text_bytes.values.take(positions - n, mode="clip") for n in range(4)
    )
    # All non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[positions] = np.where(
        current <= ord(" "), ~may_follow_space, _IS_LETTER[prev1]
    )
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = RaggedArray(text_bytes.values, boundaries).as_binary().view(pa.string())
    return words, np.searchsorted(boundaries, text_bytes.offsets)


def splits_any_token(tokens: Collection[str], delimiters: str) -> bool:
    """Check whether :func:`split` would split any of the tokens into multiple words."""
    return len(split(pa.array(list(tokens), pa.string()), delimiters)[0]) > len(tokens)
