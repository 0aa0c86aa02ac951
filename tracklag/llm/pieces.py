"""Vocabulary lookup tables for a SentencePiece BPE model."""

import functools
import sys

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from sentencepiece import SentencePieceProcessor

from tracklag.llm import arrays

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary:
    """A model's pieces, with `SPACE_MARK` replaced by a space, and their merge ranks.

    Two adjacent pieces can merge if their concatenation is also a piece. The lowest rank merges
    first, with ties going to the leftmost pair. Only lossless models are supported: they must not
    normalize the text and must use byte fallback for unknown characters.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)]
        )
        self.prefix = " " if processor.normalize("a").startswith(SPACE_MARK) else ""

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            i for i in range(self.size) if not any(check(i) for check in special_checks)
        ]
        self.ids = {
            processor.id_to_piece(i).replace(SPACE_MARK, " "): i for i in normal_ids
        }
        scores = np.array([processor.get_score(i) for i in range(self.size)])
        self.ranks = np.unique(-scores, return_inverse=True)[1]

        probe = " A  \N{LATIN SMALL LIGATURE FI}\t"
        is_supported = (
            processor.normalize(probe).replace(SPACE_MARK, " ") == self.prefix + probe
            and self.unknown not in self.byte_ids
            and np.array_equal(scores, scores.round())
            and self.ids.keys() >= set("".join(self.ids))
        )
        if not is_supported:
            raise ValueError(
                "needs a BPE model with byte fallback and without normalisation"
            )

        self.character_ids = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        piece_bytes = [b""] * self.size
        piece_bytes[self.unknown] = processor.decode([self.unknown]).encode()
        for piece, i in self.ids.items():
            piece_bytes[i] = piece.encode()
            if len(piece) == 1:
                self.character_ids[ord(piece)] = i
        for value, i in enumerate(self.byte_ids):
            piece_bytes[i] = bytes([value])
        self.spellings = pa.array(piece_bytes, pa.binary())

    def merges(self) -> list[tuple[str, str]]:
        """Return all pairs of pieces whose concatenation is also a piece."""
        splits = (
            (piece[:pos], piece[pos:])
            for piece in self.ids
            for pos in range(1, len(piece))
        )
        return [
            (left, right)
            for left, right in splits
            if left in self.ids and right in self.ids
        ]

    def characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened code points and offsets, adding the model's prefix to non-empty texts."""
        lengths = pc.utf8_length(texts).to_numpy()
        joined = "".join(self.prefix + text for text in texts.to_pylist() if text)
        offsets = arrays.lengths_to_offsets(lengths + len(self.prefix) * (lengths > 0))
        return np.frombuffer(joined.encode("utf-32-le"), "<u4"), offsets


@functools.lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """Load the vocabulary from a serialized model, cached per process."""
    return Vocabulary(model)
