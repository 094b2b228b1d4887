"""Input features for the toxicity network: hashed words and character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shortlist.llm.arrays import RaggedArray, RollingHash, concat_ranges

NUM_BUCKETS = 2**20

# Character n-gram sizes. The boundary markers at both ends of a word count as characters.
NGRAM_SIZES = (4, 5, 6)
NUM_CHANNELS = 1 + len(NGRAM_SIZES)

# Any phrase of up to WINDOW_SIZE - STRIDE + 1 words is fully contained in at least one window.
WINDOW_SIZE = 32
STRIDE = 24

_IS_WORD_BYTE = np.array(
    [value >= 0x80 or chr(value).isalnum() for value in range(256)]
)


@dataclass(frozen=True)
class TokenizedBatch:
    """``texts`` encoded as IDs in a per-batch vocabulary that ends with an empty padding word.

    Each of the ``channels`` has one row of hash buckets per vocabulary word. The first channel
    hashes the whole word, and the rest hash its character n-grams, one channel per size.
    """

    texts: RaggedArray
    channels: Sequence[RaggedArray]

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize into lowercase words made of ASCII alphanumerics and non-ASCII characters."""
        words, text_offsets = _words(texts)
        words = pc.dictionary_encode(words)
        vocab = pa.concat_arrays([pc.utf8_lower(words.dictionary), pa.array([""])])
        marked = RaggedArray.of_code_points(
            pc.binary_join_element_wise("<", vocab, ">", "")
        )
        hasher = RollingHash(marked.values)

        channels = []
        for size in (marked.lengths.max(), *NGRAM_SIZES):
            counts = np.maximum(marked.lengths - size + 1, 1)
            starts = concat_ranges(marked.starts, counts)
            hashes = hasher.between(
                starts, starts + np.minimum(marked.lengths, size).repeat(counts)
            )
            buckets = ((hashes + len(channels)) % NUM_BUCKETS).astype(np.int32)
            channels.append(RaggedArray.of_lengths(buckets, counts))
        return cls(RaggedArray(words.indices.to_numpy(), text_offsets), channels)

    def windows(self) -> RaggedArray:
        """Return each text's sliding windows as rows of word IDs, padded with the empty word."""
        counts = (
            1 + np.maximum(self.texts.lengths - WINDOW_SIZE + STRIDE - 1, 0) // STRIDE
        )
        starts = self.texts.starts.repeat(counts) + STRIDE * concat_ranges(0, counts)
        positions = starts[:, None] + np.arange(WINDOW_SIZE)
        positions[positions >= self.texts.offsets[1:].repeat(counts)[:, None]] = -1
        word_ids = np.append(self.texts.values, np.int32(len(self.channels[0]) - 1))
        return RaggedArray.of_lengths(word_ids[positions], counts)

    def bucket_counts(self, text_indices: np.ndarray) -> np.ndarray:
        """Count hash bucket occurrences in the selected texts, counting each word once per text."""
        selected = self.texts.take(text_indices)
        vocab_size = len(self.channels[0])
        pairs = np.sort(selected.owners * vocab_size + selected.values)
        doc_freqs = np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] % vocab_size, minlength=vocab_size
        )
        counts = np.zeros(NUM_BUCKETS, np.float32)
        for channel in self.channels:
            counts += np.bincount(
                channel.values, doc_freqs.repeat(channel.lengths), NUM_BUCKETS
            )
        return counts


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the batch's words and each text's offset into it."""
    text_bytes = RaggedArray.of_bytes(pc.binary_join_element_wise(texts, "", " "))
    in_word = _IS_WORD_BYTE[text_bytes.values]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    words = RaggedArray.of_lengths(
        text_bytes.values[in_word], ends - starts
    ).as_binary()
    return words.view(pa.string()), np.searchsorted(starts, text_bytes.offsets)
