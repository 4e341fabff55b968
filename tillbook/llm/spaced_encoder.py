"""Fast encoding of whole texts with a sentencepiece BPE model.

Such a model writes a space as a mark at the start of a piece, never inside one. So no piece
reaches from a word into the next, and each word with the spaces before it can be encoded on
its own, once. The ids are those of encoding the whole text at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillbook.llm.piece_encoder import PieceMemory, characters

_MARK = "▁"
_SPACE = 32


class SpacedEncoder:
    """``model``: the model file's bytes. Texts count as having one more space in front, as the model
    adds it. A word that the pieces don't give back exactly becomes the id ``lossy``, which the
    model itself doesn't use. ``pieces``: the bytes of each id."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        if any(_MARK in name.lstrip(_MARK) for name in names):
            raise ValueError("the model has pieces with a space inside")
        self.pieces = [self._bytes(i, name) for i, name in enumerate(names)] + [b""]
        self.lossy = size
        self.before = len(self.model.encode("x"))
        self.memory = PieceMemory(self._encode_new)

    def _bytes(self, i: int, name: str) -> bytes:
        if self.model.is_byte(i):
            return bytes([int(re.fullmatch("<0x(..)>", name)[1], 16)])
        return b"" if self.model.is_control(i) or self.model.is_unknown(i) else name.replace(_MARK, " ").encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text. Null counts as empty, which is a
        single space here."""
        joined, chars, bounds = characters([" " + (x or "") for x in texts.to_pylist()])
        space = chars == _SPACE
        start = space.copy()
        start[1:] &= ~space[:-1]
        start[bounds[:-1]] = True
        starts = np.flatnonzero(start)
        ids, before = self.memory.look_up(joined, chars, starts)
        return ids, np.diff(before[np.searchsorted(starts, bounds)])

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # a letter in front keeps the model from adding a space of its own
        found = [ids[self.before :] for ids in self.model.encode(["x" + word for word in words], num_threads=1)]
        for k, word in enumerate(words):
            if b"".join([self.pieces[i] for i in found[k]]) != word.encode():
                found[k] = [self.lossy]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
