"""Shuffle-free SentencePiece encoding and decoding of text columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shortlist.functions.numeric import column_named
from shortlist.llm import word_cache
from shortlist.llm.arrays import RaggedArray
from shortlist.llm.columns import sliced_arrow_udf, sliced_text_udf, iter_slices
from shortlist.llm.piece_lattice import SECTION, Segmenter
from shortlist.llm.piece_model import PieceModel

# Maps the surrogates that "surrogateescape" produces for invalid UTF-8 bytes to U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """Column functions for a unigram or BPE model. ``model`` holds the model file's bytes."""

    model: bytes

    def encode(self, text_col: str = "text") -> Column:
        """Encode text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        return sliced_text_udf(
            self._encode, text_col, "array<int>", word_cache.SLICE_SIZE
        )

    def decode(self, ids_col: str = "ids") -> Column:
        """Decode each array of token ids to text.

        A null array decodes to null. Null and control ids are skipped, out-of-vocabulary ids decode
        as the unknown piece, and each byte piece that is not part of valid UTF-8 becomes U+FFFD.
        """
        return sliced_arrow_udf(
            self._decode, column_named(ids_col).cast("array<long>"), "string", 2**18
        )

    def encode_checked(self, text_col: str = "text") -> Column:
        """Return a struct of ``ids`` and ``round_trip``, true if the ids decode to the input text.

        The round trip fails if normalization changes the text, if the model cannot represent a
        character, or if the text contains U+2581, which SentencePiece reserves for spaces.
        """
        return_type = "struct<ids: array<int>, round_trip: boolean>"
        return sliced_text_udf(
            self._encode_checked, text_col, return_type, word_cache.SLICE_SIZE
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        return _get_encoder(self.model)(
            _load_model(self.model).normalized(texts)
        ).as_lists()

    def _encode_checked(self, texts: pa.Array) -> pa.Array:
        ids = self._encode(texts)
        decoded = pa.concat_arrays(
            [self._decode(ids[rows]) for rows in iter_slices(ids, 2**18)]
        )
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoded, texts)], ["ids", "round_trip"]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        model = _load_model(self.model)
        flat_ids = id_lists.flatten()
        ids = flat_ids.fill_null(-1).to_numpy()
        rows = pc.list_parent_indices(id_lists).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown)
        has_text = np.asarray(flat_ids.is_valid()) & (model.surfaces.lengths[ids] > 0)
        tokens = RaggedArray.of_lengths(
            ids[has_text], np.bincount(rows[has_text], minlength=len(id_lists))
        )

        buffers = (
            model.surfaces.take(tokens.values)
            .joined(tokens.offsets)
            .as_binary()
            .to_pylist()
        )
        first_ids = np.append(tokens.values, model.unknown)[tokens.starts]
        prefix_lengths = (model.opens_word[first_ids] & model.adds_space).tolist()
        texts = [
            _decode_utf8(content[start:])
            for content, start in zip(buffers, prefix_lengths)
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


@lru_cache(maxsize=1)
def _load_model(content: bytes) -> PieceModel:
    return PieceModel(content)


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> Callable[[pa.Array], RaggedArray]:
    """Build the encoder once per worker, so that its word cache is reused across tasks."""
    model = _load_model(content)
    segmenter = Segmenter(model)

    def encode(texts: pa.Array) -> RaggedArray:
        return reduce(
            RaggedArray.followed_by,
            (segmenter(texts[rows]) for rows in iter_slices(texts, SECTION)),
        )

    # Skip unknown delimiters, which would share one id with any unknown characters before them.
    known = [
        char
        for char in word_cache.BREAKS
        if char in model.ids or model.byte_ids is not None
    ]
    delimiters = "".join(
        char for char in known if not word_cache.splits_any_token(model.ids, char)
    )
    return word_cache.WordCache(encode, delimiters) if " " in delimiters else encode


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
