"""Encoding whole texts through a cache of their space-separated pieces.

A byte-level BPE tokenizer never merges across a space that follows a visible
character, so a text can be cut before such spaces and each distinct piece
encoded once per task.  Texts repeat most of their pieces, which makes this
many times faster than encoding every text from scratch, with equal ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from starmart.llm.tables import ragged_ranges

# A space after white space may belong to a run that is split elsewhere.
_SPACE_AFTER_SPACE = re.compile(r"\s ")


class _Codes(dict):
    """Numbers for pieces, given out on first sight; new pieces wait in ``new``."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        code = self[piece] = len(self)
        self.new.append(piece)
        return code


class PieceEncoder:
    """Token ids of texts, encoding each distinct piece only once.

    ``encode_pieces`` returns the ids of a list of strings as one flat array
    and their numbers of ids.  ``special`` maps strings that stand for one id
    wherever they occur.  The cache starts afresh beyond ``max_pieces``, which
    bounds its memory and changes no result.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        special: dict[str, int],
        max_pieces: int = 400_000,
    ) -> None:
        self.encode_pieces = encode_pieces
        self.special = special
        self.max_pieces = max_pieces
        by_length = sorted(special, key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(map(re.escape, by_length))})") if special else None
        self._reset()

    def _reset(self) -> None:
        self.after_space = _Codes()
        self.as_is = _Codes()
        self.ids = {True: np.zeros(0, np.int32), False: np.zeros(0, np.int32)}
        self.ends = {True: np.zeros(1, np.int64), False: np.zeros(1, np.int64)}

    def _learn(self, codes: _Codes, spaced: bool) -> None:
        if not codes.new:
            return
        ids, lengths = self.encode_pieces([" " + x for x in codes.new] if spaced else codes.new)
        self.ids[spaced] = np.concatenate([self.ids[spaced], ids])
        self.ends[spaced] = np.concatenate(
            [self.ends[spaced], self.ends[spaced][-1] + np.cumsum(lengths)]
        )
        codes.new = []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one flat array, and each text's number of ids."""
        if len(self.after_space) + len(self.as_is) > self.max_pieces:
            self._reset()
        # Codes of pieces after a space are kept as they are, others as ~code.
        codes: list[int] = []
        counts = []
        for text in texts:
            before = len(codes)
            parts = [text or ""]
            if self.split and any(s in parts[0] for s in self.special):
                parts = self.split.split(parts[0])
            for part in parts:
                if part in self.special or _SPACE_AFTER_SPACE.search(part):
                    codes.append(~self.as_is[part])
                elif part:
                    first, *rest = part.split(" ")
                    if first:
                        codes.append(~self.as_is[first])
                    codes += map(self.after_space.__getitem__, rest)
            counts.append(len(codes) - before)
        self._learn(self.after_space, True)
        self._learn(self.as_is, False)
        code = np.array(codes, np.int64)
        plain = code < 0
        code[plain] = ~code[plain]
        n_spaced = len(self.ids[True])
        starts, lengths = np.empty(len(code), np.int64), np.empty(len(code), np.int64)
        for spaced, chosen, base in ((True, ~plain, 0), (False, plain, n_spaced)):
            ends, which = self.ends[spaced], code[chosen]
            starts[chosen] = ends[which] + base
            lengths[chosen] = ends[which + 1] - ends[which]
        ids = np.concatenate([self.ids[True], self.ids[False]])[ragged_ranges(starts, lengths)]
        cuts = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])
        return ids, np.diff(cuts[text_ends])
