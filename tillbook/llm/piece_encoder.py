"""Fast encoding of whole texts with a byte-level BPE tokenizer.

Such a tokenizer first splits a text into pieces (a word with the space before it, a
number, punctuation, white space) and encodes each piece on its own. Pieces repeat, so
each batch is split with vectorised character classes, and the tokenizer only sees pieces
that it hasn't met before. Two kinds of text go to the tokenizer whole: those that quote one
of its added tokens, such as a control string, since it looks for these before it splits, and
those with characters newer than Python's tables. The ids are those of encoding the whole text
at once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.words import U64, mix, run_hashes

#: Pieces remembered at most, and their ids; beyond either the memory starts anew from the current batch.
MAX_PIECES = 3_000_000
MAX_IDS = 12_000_000
_CHARACTERS = 0x110000
_OTHER, _LETTER, _NUMBER, _SPACE, _UNKNOWN = range(5)
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_APOSTROPHE = ord("'")


def _character_kinds() -> np.ndarray:
    """The class of every character."""
    names = {"L": _LETTER, "N": _NUMBER}
    categories = [unicodedata.category(chr(c)) for c in range(_CHARACTERS)]
    kinds = np.array([_UNKNOWN if c == "Cn" else names.get(c[0], _OTHER) for c in categories], np.uint8)
    kinds[_SPACES] = _SPACE
    return kinds


class PieceMemory:
    """The ids of text pieces. ``encode`` takes new pieces and returns all their ids in order,
    and the number of ids of each piece."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.codes = mix(np.arange(1, _CHARACTERS + 1, dtype=U64))
        self.keys = np.zeros(0, U64)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def look_up(self, joined: str, chars: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces that ``joined``, with the character numbers ``chars``, is cut into
        at ``starts``, and how many ids stand before each piece and after the last."""
        ends = np.append(starts[1:], len(chars))[: len(starts)]
        distinct, at, which = np.unique(
            run_hashes(chars, starts, ends, self.codes), return_index=True, return_inverse=True
        )
        known = self._known(distinct)
        new = np.flatnonzero(~known)
        if len(new):
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self._learn(distinct[new], [joined[a:b] for a, b in spans], distinct[known])
        place = np.searchsorted(self.keys, distinct)[which]
        counts = self.size[place]
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[np.repeat(self.first[place] - total[:-1], counts) + np.arange(total[-1])], total

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def _learn(self, keys: np.ndarray, pieces: list[str], in_use: np.ndarray) -> None:
        ids, size = self.encode(pieces)
        if len(self.keys) + len(keys) > MAX_PIECES or len(self.ids) + len(ids) > MAX_IDS:
            self._keep(np.searchsorted(self.keys, in_use))
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, np.cumsum(size) - size + len(self.ids))
        self.size = np.insert(self.size, at, size)
        self.keys = np.insert(self.keys, at, keys)
        self.ids = np.concatenate([self.ids, ids])

    def _keep(self, rows: np.ndarray) -> None:
        size = self.size[rows]
        first = np.cumsum(size) - size
        self.ids = self.ids[np.repeat(self.first[rows] - first, size) + np.arange(size.sum())]
        self.keys, self.size, self.first = self.keys[rows], size, first


def characters(strings: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Texts joined, the numbers of their characters, and where each text begins and the last ends."""
    joined = "".join(strings)
    sizes = np.array([len(x) for x in strings], np.int64)
    return joined, np.frombuffer(joined.encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(sizes)])


class PieceEncoder:
    """``settings``: the tokenizer's JSON. With ``controls_as_text``, control strings inside texts
    are ordinary text."""

    def __init__(self, settings: str, controls_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.encode_special_tokens = controls_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [] if controls_as_text else [token.content for token in added]
        self.kinds = _character_kinds()
        self.memory = PieceMemory(self._encode_new)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text. Null counts as empty."""
        strings = [x or "" for x in texts.to_pylist()]
        joined, chars, bounds = characters(strings)
        kind = self.kinds[chars]
        whole = {k for k, x in enumerate(strings) if any(token in x for token in self.added)}
        whole |= set((np.searchsorted(bounds, np.flatnonzero(kind == _UNKNOWN), "right") - 1).tolist())
        if not whole:
            return self._encode_pieces(joined, chars, kind, bounds)
        at = sorted(whole)
        found = [e.ids for e in self.tokenizer.encode_batch([strings[k] for k in at], add_special_tokens=False)]
        for k in at:
            strings[k] = ""
        joined, chars, bounds = characters(strings)
        ids, counts = self._encode_pieces(joined, chars, self.kinds[chars], bounds)
        sizes = [len(x) for x in found]
        ids = np.insert(ids, np.repeat(np.cumsum(counts)[at], sizes), np.concatenate(found).astype(np.uint32))
        counts[at] = sizes
        return ids, counts

    def _encode_pieces(self, joined: str, chars: np.ndarray, kind: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(self._piece_starts(chars, kind, bounds))
        ids, before = self.memory.look_up(joined, chars, starts)
        return ids, np.diff(before[np.searchsorted(starts, bounds)])

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(pieces))

    def _piece_starts(self, chars: np.ndarray, kind: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Marks each character that begins a piece. ``bounds``: where texts begin and end."""
        n = len(chars)
        edge = np.zeros(n + 1, bool)
        edge[bounds] = True
        run = edge[:n].copy()
        run[1:] |= kind[1:] != kind[:-1]
        space = kind == _SPACE
        start = run.copy()
        # the last white space before other text begins a piece; a plain space joins that text
        inner = np.flatnonzero(run[1:] & ~edge[1:n] & space[:-1]) + 1 if n else np.zeros(0, np.int64)
        start[inner - 1] = True
        start[inner[chars[inner - 1] == 32]] = False
        # English contractions: 's 't 'm 'd 're 've 'll
        at = np.flatnonzero(start & (chars == _APOSTROPHE))
        letter = np.append(chars, [0, 0]).astype(np.int64)
        one, two = letter[at + 1], letter[at + 2]
        same, longer = ~edge[np.minimum(at + 1, n)], ~edge[np.minimum(at + 2, n)]
        short = same & np.isin(one, [ord(c) for c in "stmd"])
        long = same & longer & np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        for found, size in ((at[short], 2), (at[long], 3)):
            start[found + 1] = False
            after = found + size
            after = after[after < n]
            start[after[(kind[after] == _LETTER)]] = True
        return start
