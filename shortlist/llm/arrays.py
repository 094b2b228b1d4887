"""NumPy views of Arrow batches and hashing utilities shared by the text operators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-distributed bits: the golden ratio and a SplitMix64 constant.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> RaggedArray:
        """View the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        """Decode a string column into Unicode code points. Nulls become empty rows."""
        utf32_bytes = str(cls.of_bytes(texts).values, "utf-8").encode("utf-32-le")
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        return cls.of_lengths(np.frombuffer(utf32_bytes, "<u4"), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index in the given order. Indices may repeat."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Merge the rows between each pair of consecutive ``row_offsets`` into a single row."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Concatenate this array's rows with those of ``other``."""
        offsets = np.concatenate([self.starts, other.offsets + len(self.values)])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the bytes of each row."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        column = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
        return column.cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that similar inputs give dissimilar outputs."""
    hashes = (hashes ^ (hashes >> 31)) * _MIX_MULTIPLIER
    return hashes ^ (hashes >> 29)


class RollingHash:
    """Karp-Rabin hashing of any slice of a sequence in constant time, using prefix sums."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + 1) * inverse_powers, out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return a position-independent hash of the values in each ``[start, end)`` range."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._powers[starts]
        )

    def grams(self, size: int) -> np.ndarray:
        """Return the hash of every n-gram of length ``size``."""
        return self.between(slice(None, -size), slice(size, None))
