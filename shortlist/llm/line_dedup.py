"""Deduplicate runs of consecutive lines across a corpus using winnowing.

A window is the shortest run starting at a given line that has ``min_lines`` lines or
``min_words`` words. Its fingerprint is the line with the minimum hash, the rightmost on ties.
Every occurrence of a window selects the same line, so no duplicate is missed.

Positions are joined on fingerprint, and each match is extended: left to the start of the windows
that selected it, then right one line at a time. Each extension is compared with its earliest
occurrence rather than pairwise, which keeps the cost linear even when millions of documents share
a passage. Overlapping extensions are then merged into the full duplicate run.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, inline, struct, when
from xxhash import xxh3_128_digest

from shortlist.llm.arrays import RaggedArray, mix_hashes
from shortlist.llm.columns import (
    document_identity,
    sliced_text_udf,
    unpacked,
    row_struct,
)
from shortlist.llm.groups import materialize_lookup, join_duplicate_groups
from shortlist.llm.spans import total_span_length, merge_spans, spans_or_empty, outside
from shortlist.session import stored

MIN_LINES = 3
MIN_WORDS = 30

_FINGERPRINTS_SCHEMA = """array<struct<
    fingerprint: long, extensions: array<struct<extension: long, start: int, end: int>>
>>"""


def find_repeated_runs(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the line ``spans`` to delete for each ``document`` that contains duplicate runs."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    fingerprints = sliced_text_udf(
        partial(_winnow_lines, min_lines, min_words), text, _FINGERPRINTS_SCHEMA
    )
    positions = stored(
        documents.select(document_identity(key, text), inline(fingerprints)),
        "positions",
    )

    matches = join_duplicate_groups(positions, ["fingerprint"], [], "document")
    extended = stored(
        matches.select("document", "fingerprint", inline("extensions")), "matches"
    )
    position = struct("document", "start")
    earliest = F.min(position).alias("earliest")
    verified = join_duplicate_groups(
        extended, ["fingerprint", "extension"], [earliest], "document"
    )
    return merge_spans(verified.filter(position > col("earliest")))


def delete_repeated_runs(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    *,
    key: str = "doc_id",
    text: str = "text",
    count: str = "lines_deleted",
) -> DataFrame:
    """Return all rows with duplicate runs removed and the number of deleted lines in ``count``.

    A run is deleted if it has at least ``min_lines`` lines or ``min_words`` words and also occurs
    earlier, ordered by ``key`` and then line number. Lines are split on ``\\n`` and trimmed for
    comparison. Blank lines are ignored when matching and removed only inside a deleted run.

    Texts without duplicates, including null and empty texts, are unchanged. Null keys sort last.
    Rows with the same key and text are treated as one document and get the same result; other ties
    on the key are broken by a hash of the text. An existing ``count`` column is replaced.
    """
    runs = materialize_lookup(
        find_repeated_runs(documents, min_lines, min_words, key=key, text=text)
    )
    original_text = col("row")[text]
    spans = col("spans")
    remaining_text = array_join(outside(F.split(original_text, "\n"), spans), "\n")
    output_cols = {
        text: when(spans.isNull(), original_text).otherwise(remaining_text),
        count: total_span_length(spans_or_empty(spans)),
    }
    rows = documents.select(row_struct(), document_identity(key, text))
    return unpacked(rows.join(runs, "document", "left"), output_cols)


def _winnow_lines(min_lines: int, min_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's fingerprints, with the hash and line span of every extension."""
    lines, text_indices, line_numbers = _non_blank_lines(texts)
    # One half of each 128-bit line hash selects fingerprints; the other verifies extensions.
    digests = b"".join(map(xxh3_128_digest, lines.to_numpy(zero_copy_only=False)))
    selection_hashes, check_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T

    word_offsets = _cumulative_word_counts(lines)
    first = np.arange(len(lines))
    min_words_ends = np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
    last = np.minimum(first + min_lines, min_words_ends) - 1
    text_ends = np.searchsorted(text_indices, text_indices, "right")
    first = first[last < text_ends]
    last = last[last < text_ends]

    # Any longer duplicate is covered by overlapping runs of this many lines.
    steps = np.arange(max(min_lines, 2))
    selected, hashes = first, [check_hashes[first]]
    for step in steps[1:]:
        line = np.minimum(first + step, last)
        selected = np.where(
            selection_hashes[line] <= selection_hashes[selected], line, selected
        )
        hashes.append(
            mix_hashes(hashes[-1]) + check_hashes.take(first + step, mode="clip")
        )

    ends = first[:, None] + steps
    window, step = np.nonzero((ends >= last[:, None]) & (ends < text_ends[first, None]))
    spans = [line_numbers[first[window]], line_numbers[ends[window, step]] + 1]
    extensions = pa.StructArray.from_arrays(
        [np.array(hashes)[step, window].view(np.int64), *spans],
        ["extension", "start", "end"],
    )
    selected, counts = np.unique(selected[window], return_counts=True)
    fingerprints = pa.StructArray.from_arrays(
        [
            selection_hashes[selected].view(np.int64),
            RaggedArray.of_lengths(extensions, counts).as_lists(),
        ],
        ["fingerprint", "extensions"],
    )
    fingerprint_counts = np.bincount(text_indices[selected], minlength=len(texts))
    return RaggedArray.of_lengths(fingerprints, fingerprint_counts).as_lists()


def _non_blank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the trimmed non-blank lines, their source text indices and their line numbers."""
    split = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(split.flatten()).cast(pa.binary())
    sizes = RaggedArray.of_lengths(
        pc.binary_length(lines).to_numpy(), split.value_lengths().to_numpy()
    )
    non_blank = np.flatnonzero(sizes.values)
    text_indices = sizes.owners[non_blank]
    return (
        lines.take(non_blank),
        text_indices,
        (non_blank - sizes.starts[text_indices]).astype(np.int32),
    )


def _cumulative_word_counts(lines: pa.Array) -> np.ndarray:
    """Return the cumulative word count before each line, followed by the total."""
    line_bytes = RaggedArray.of_bytes(lines)
    is_space = line_bytes.values <= ord(" ")
    is_word_start = ~is_space & np.roll(is_space, 1)
    is_word_start[line_bytes.starts] = True
    return np.searchsorted(np.flatnonzero(is_word_start), line_bytes.offsets)
