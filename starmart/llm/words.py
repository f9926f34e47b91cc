"""Words as numbers, for work on whole batches of texts in numpy."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa


class Numbers(dict):
    """Numbers for words, given out from 0 on first sight."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as bytes; nulls are empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def numbered(texts: list[list[bytes]], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts' words in one flat array, and each text's number of words."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum())), sizes
