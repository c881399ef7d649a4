"""64-bit hashes of the words of a text, and of every run of so many words."""

from __future__ import annotations

import numpy as np

_BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, 256, "uint64")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers over their whole range."""
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, "uint64"), np.full(n, base)]))


class WordHasher:
    """Hashes the words of texts in UTF-8. Words are runs of bytes without ASCII white space."""

    def __init__(self):
        self._up, self._down = _powers(FACTOR, 1 << 16), _powers(_INVERSE, 1 << 16)

    def words(self, text: bytes) -> np.ndarray:
        """One hash per word, in the order of the text."""
        data = np.frombuffer(text, "u1")
        if len(data) >= len(self._up):
            self._up, self._down = _powers(FACTOR, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        space = np.concatenate([[True], _SPACE[data], [True]])
        borders = np.flatnonzero(space[1:] != space[:-1])
        start, end = borders[::2], borders[1::2]
        # A word's hash is a difference of running sums, shifted back to the start of the text.
        sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(_BYTE_CODES[data] * self._up[: len(data)])])
        return mix((sums[end] - sums[start]) * self._down[start] + (end - start).astype("uint64"))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of each run of ``length`` words; none if there are fewer."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, "uint64")
    total = np.zeros(count, "uint64")
    for k in range(length):
        total = total * FACTOR + words[k : count + k]
    return mix(total + np.uint64(length))
