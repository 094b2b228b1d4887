"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

Each character n-gram of length ``gram`` is hashed, and the minimum of every ``window`` consecutive
hashes is selected along with its position. Two texts with a common substring of
``gram + window - 1`` characters therefore share a selected hash from that substring. About
``2 / (window + 1)`` of all hashes are selected.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_intersect, array_union, size, when

from shortlist.llm.arrays import RaggedArray, RollingHash, concat_ranges
from shortlist.llm.columns import sliced_text_udf

# These defaults guarantee a match for any common substring of at least 50 characters.
NGRAM_SIZE = 16
WINDOW_SIZE = 35

# Windows per chunk, chosen so that the working arrays fit in the CPU cache.
_CHUNK_SIZE = 2**15

_SENTINEL_CODE_POINT = 0x110000
_SENTINEL_HASH = np.iinfo(np.uint64).max


def fingerprint(
    text: str = "text", gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return a struct of selected ``hashes`` and their 0-based code point ``positions``, in order.

    Ties within a window go to the rightmost hash. A text too short for a full window yields its
    minimum hash, a text shorter than ``gram`` is hashed whole, and null or empty text has no hashes.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")
    kernel = partial(_winnow, gram, window)
    return sliced_text_udf(
        kernel, text, "struct<hashes: array<long>, positions: array<int>>"
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the offset of the rightmost minimum in each sliding window of ``window`` hashes."""
    minima, width = hashes, 1
    offsets = np.zeros(len(hashes), np.min_scalar_type(window))
    while width < window:
        step = min(width, window - width)
        use_right = minima[step:] <= minima[:-step]
        offsets = offsets[:-step] + use_right * (
            offsets[step:] + step - offsets[:-step]
        )
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return offsets


def _winnow(gram: int, window: int, texts: pa.Array) -> pa.Array:
    code_points = RaggedArray.of_code_points(texts)
    window_span = gram + window - 1
    lengths = code_points.lengths
    padding = np.maximum(window_span - lengths, 0)
    padded_values = np.insert(
        code_points.values,
        np.repeat(code_points.offsets[1:], padding),
        _SENTINEL_CODE_POINT,
    )
    padded = RaggedArray.of_lengths(padded_values, lengths + padding)
    is_ngram_start = _prefix_mask(padded, np.maximum(lengths - gram + 1, lengths > 0))
    is_window_start = _prefix_mask(
        padded, np.maximum(lengths - window_span + 1, lengths > 0)
    )

    positions, hashes = [], []
    for start in range(0, len(padded_values) - window_span + 1, _CHUNK_SIZE):
        ngram_hashes = RollingHash(
            padded_values[start : start + _CHUNK_SIZE + window_span - 1]
        ).grams(gram)
        ngram_hashes[~is_ngram_start[start : start + len(ngram_hashes)]] = (
            _SENTINEL_HASH
        )
        offsets = rightmost_minima(ngram_hashes, window)
        indices = (np.arange(len(offsets)) + offsets)[
            is_window_start[start : start + len(offsets)]
        ]
        indices = indices[np.diff(indices, prepend=-1) > 0]
        positions.append(start + indices)
        hashes.append(ngram_hashes[indices].view(np.int64))

    positions, unique_indices = np.unique(np.concatenate(positions), return_index=True)
    doc_hashes = RaggedArray(
        np.concatenate(hashes)[unique_indices],
        np.searchsorted(positions, padded.offsets),
    )
    doc_positions = RaggedArray(
        (positions - padded.starts[doc_hashes.owners]).astype(np.int32),
        doc_hashes.offsets,
    )
    return pa.StructArray.from_arrays(
        [doc_hashes.as_lists(), doc_positions.as_lists()], ["hashes", "positions"]
    )


def _prefix_mask(rows: RaggedArray, counts: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``counts`` values of each row."""
    mask = np.ones(len(rows.values), bool)
    mask[concat_ranges(rows.starts + counts, rows.lengths - counts)] = False
    return mask
