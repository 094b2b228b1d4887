"""Vocabulary, scores and normalization rules parsed from a SentencePiece model file."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from shortlist.llm.arrays import RaggedArray

# SentencePiece's whitespace marker. Pieces and texts here use a literal space instead.
_SPACE = "▁"

_PieceType = ModelProto.SentencePiece


class PieceModel:
    """A unigram or BPE model. User-defined and unused pieces are not supported.

    Attributes:
        ids: Mapping from piece text to id, for pieces that can match input text.
        surfaces: The UTF-8 bytes that each id decodes to.
        byte_ids: The id of each byte value, or None if byte fallback is disabled.
    """

    def __init__(self, model_proto: bytes) -> None:
        model = ModelProto.FromString(model_proto)
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        types = [piece.type for piece in model.pieces]
        if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if {_PieceType.USER_DEFINED, _PieceType.UNUSED} & set(types):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )

        self._processor = SentencePieceProcessor(model_proto=model_proto)
        self._spellings = [piece.piece.replace(_SPACE, " ") for piece in model.pieces]
        self.ids = {
            text: i
            for i, text in enumerate(self._spellings)
            if types[i] == _PieceType.NORMAL
        }
        self.scores = np.array([piece.score for piece in model.pieces])
        self._merge_scores = {
            text: float(self.scores[i]) for text, i in self.ids.items()
        }
        self.is_bpe = trainer.model_type == TrainerSpec.BPE
        self.unknown = types.index(_PieceType.UNKNOWN)
        self.adds_space = normalizer.add_dummy_prefix

        surfaces = [
            text.encode() if text in self.ids else b"" for text in self._spellings
        ]
        surfaces[self.unknown] = trainer.unk_surface.encode()
        self.opens_word = np.array(
            [text in self.ids and text[0] == " " for text in self._spellings]
        )
        self.byte_ids = None
        if trainer.byte_fallback:
            self.byte_ids = np.array(
                [self._processor[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
            )
            for byte_value, piece_id in enumerate(self.byte_ids):
                surfaces[piece_id] = bytes([byte_value])
        self.surfaces = RaggedArray.of_bytes(pa.array(surfaces))

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's character and whitespace normalization rules to the texts."""
        normalized_texts = pa.array(
            self._processor.normalize(texts.to_pylist()), pa.string()
        )
        return pc.replace_substring(normalized_texts, _SPACE, " ")

    def stays_apart(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the pair's text as the same pieces, ignoring unknown ids."""
        pieces = [self._spellings[i] for i in (left, right) if i != self.unknown]
        symbols, no_merge = list("".join(pieces)), -np.inf
        while len(symbols) > 1:
            scores = [
                self._merge_scores.get(a + b, no_merge) for a, b in pairwise(symbols)
            ]
            if (best_score := max(scores)) == no_merge:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pieces
