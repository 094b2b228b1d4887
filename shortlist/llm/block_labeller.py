"""A bidirectional LSTM that labels a page's leaf blocks, based on Leonhardt et al. (2020).

The model reads all of a page's blocks as one sequence, so each prediction has full-page context.
A block's features are the set of terms on its tag path, its hashed word counts, and numeric
features describing its size and the text that shares its ancestors.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shortlist.llm.arrays import (
    RaggedArray,
    RollingHash,
    lengths_to_offsets,
    concat_ranges,
)
from shortlist.llm.html_blocks import Block, extract_leaf_blocks, extract_path_terms
from shortlist.llm.recurrent import LSTM, Adam, init_weights, sigmoid

_MAX_PATH_TERMS = 256
_TYPICAL_PATH_LENGTH = 8
_WORD_BUCKETS = 64
_NUM_NUMERIC_FEATURES = 11
_PROJECTION_SIZE = 32
_HIDDEN_SIZE = 24

_TRAIN_STEPS = 300
_PAGES_PER_BATCH = 32
_LEARNING_RATE = 0.02

# Fraction of blocks whose word features are zeroed in training, to avoid memorising the text.
_WORD_DROPOUT = 0.5

# Number of blocks converted to dense float inputs at a time.
_BLOCKS_PER_BATCH = 2**13


class BlockFeatures(NamedTuple):
    """Per-block path bitmask, word bucket frequencies scaled to 0-255, and numeric features."""

    paths: np.ndarray
    words: np.ndarray
    measures: np.ndarray

    def dense(self, rows: np.ndarray | slice) -> np.ndarray:
        """Build the dense input matrix for the selected blocks."""
        paths = np.unpackbits(self.paths[rows], axis=1)
        word_freqs = self.words[rows] / np.float32(255)
        return np.hstack([paths, word_freqs, self.measures[rows]], dtype=np.float32)


class BlockLabeller:
    """Classify blocks as main content or boilerplate, ignoring out-of-vocabulary path terms."""

    def __init__(self, terms: Sequence[str], rng: np.random.Generator) -> None:
        self._bits = {term: 1 << index for index, term in enumerate(terms)}
        input_size = _MAX_PATH_TERMS + _WORD_BUCKETS + _NUM_NUMERIC_FEATURES
        self._projection = init_weights(rng, _PROJECTION_SIZE, input_size)
        # Path features are sparse (few terms per path), so scale up their weights to compensate.
        self._projection[:, :_MAX_PATH_TERMS] *= (
            input_size / _TYPICAL_PATH_LENGTH
        ) ** 0.5
        self._layer = LSTM(_PROJECTION_SIZE, _HIDDEN_SIZE, rng)
        self._readout = init_weights(rng, 2 * _HIDDEN_SIZE)

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Sequence[str]]], seed: int = 42
    ) -> BlockLabeller:
        """Train on pairs of page HTML and the texts of its main-content blocks."""
        term_counts = Counter(
            term for html, _ in examples for term in sorted(extract_path_terms(html))
        )
        rng = np.random.default_rng(seed)
        labeller = cls(
            [term for term, _ in term_counts.most_common(_MAX_PATH_TERMS)], rng
        )

        texts, offsets, features = labeller._read([html for html, _ in examples])
        main_texts = [set(lines) for _, lines in examples]
        page_idx = np.arange(len(examples)).repeat(np.diff(offsets))
        is_main = np.array(
            [text in main_texts[page] for text, page in zip(texts, page_idx)],
            np.float32,
        )
        if len(texts):
            labeller._train(features, offsets, is_main, rng)
        return labeller

    def extract(self, pages: pa.Array) -> pa.Array:
        """Extract each page's main content, one block per line."""
        texts, offsets, features = self._read(pages.to_pylist())
        projected = np.empty((len(texts), _PROJECTION_SIZE), np.float32)
        for start in range(0, len(texts), _BLOCKS_PER_BATCH):
            rows = slice(start, start + _BLOCKS_PER_BATCH)
            projected[rows] = features.dense(rows) @ self._projection.T
        is_main = (self._layer(projected, offsets)[0] @ self._readout > 0).tolist()
        main_texts = (
            compress(texts[a:b], is_main[a:b]) for a, b in pairwise(offsets.tolist())
        )
        return pa.array(map("\n".join, main_texts), pa.string())

    def _train(
        self,
        features: BlockFeatures,
        offsets: np.ndarray,
        is_main: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        optimiser = Adam(
            [self._projection, *self._layer.weights, self._readout],
            _LEARNING_RATE,
            _TRAIN_STEPS,
        )
        lengths = np.diff(offsets)
        for _ in range(_TRAIN_STEPS):
            pages = rng.choice(np.flatnonzero(lengths), _PAGES_PER_BATCH)
            rows = concat_ranges(offsets[pages], lengths[pages])
            inputs = features.dense(rows)
            inputs[
                rng.random(len(rows)) < _WORD_DROPOUT,
                _MAX_PATH_TERMS:-_NUM_NUMERIC_FEATURES,
            ] = 0
            projected = inputs @ self._projection.T
            states, backward = self._layer(
                projected, lengths_to_offsets(lengths[pages]), training=True
            )
            d_logits = (sigmoid(states @ self._readout) - is_main[rows]) / len(rows)
            d_projected, d_layer = backward(np.outer(d_logits, self._readout))
            optimiser.update([d_projected.T @ inputs, *d_layer, d_logits @ states])

    def _read(
        self, pages: Sequence[str]
    ) -> tuple[list[str], np.ndarray, BlockFeatures]:
        """Parse pages into block texts, per-page block offsets and block features."""
        encode_terms = lru_cache(None)(
            lambda terms: sum({self._bits.get(term, 0) for term in terms})
        )
        blocks_by_page = [extract_leaf_blocks(html, encode_terms) for html in pages]
        blocks = [block for page_blocks in blocks_by_page for block in page_blocks]
        texts = [block.text for block in blocks]
        offsets = lengths_to_offsets([*map(len, blocks_by_page)])

        paths = b"".join(
            [block.path.to_bytes(_MAX_PATH_TERMS // 8) for block in blocks]
        )
        paths = np.frombuffer(paths, np.uint8).reshape(-1, _MAX_PATH_TERMS // 8)
        return (
            texts,
            offsets,
            BlockFeatures(
                paths,
                _word_bucket_frequencies(texts),
                _numeric_features(blocks, offsets),
            ),
        )


def _word_bucket_frequencies(texts: list[str]) -> np.ndarray:
    text_bytes = RaggedArray.of_bytes(
        pa.array([f"{text} " for text in texts], pa.string())
    )
    word_ends = np.flatnonzero(text_bytes.values == ord(" "))
    # Setting bit 0x20 lowercases ASCII letters.
    hashes = RollingHash(text_bytes.values | 0x20).between(
        np.append(0, word_ends + 1)[:-1], word_ends
    )
    buckets = RaggedArray(
        (hashes % _WORD_BUCKETS).astype(int),
        np.searchsorted(word_ends, text_bytes.offsets),
    )
    flat_idx = buckets.owners * _WORD_BUCKETS + buckets.values
    counts = np.bincount(flat_idx, minlength=len(texts) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return (counts * (255 / (buckets.lengths[:, None] + 3))).astype(np.uint8)


def _numeric_features(blocks: list[Block], offsets: np.ndarray) -> np.ndarray:
    sizes = RaggedArray(np.array([len(block.text) for block in blocks], float), offsets)
    link_density = np.array([block.linked for block in blocks])
    page_idx = sizes.owners
    non_link_chars = sizes.values * (1 - link_density) + 1
    ancestors = np.array([block.ancestors for block in blocks], int).reshape(-1, 3)

    columns = [np.ones(len(blocks)), np.log(sizes.values) / 2 - 2, link_density]
    for ancestor_ids in ancestors.T:
        _, group_idx = np.unique(page_idx << 32 | ancestor_ids, return_inverse=True)
        columns.append(
            np.bincount(group_idx, non_link_chars)[group_idx]
            / np.bincount(page_idx, non_link_chars)[page_idx]
        )
        columns.append(np.diff(group_idx, prepend=-1) == 0)
    position = concat_ranges(0, sizes.lengths)
    columns += [position == 0, position == sizes.lengths[page_idx] - 1]
    return np.column_stack(columns).astype(np.float32)
