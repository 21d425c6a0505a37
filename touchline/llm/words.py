"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BYTES = np.arange(256, dtype=np.uint8)

#: Bytes that can't be in a word: ASCII white space.
WHITE_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])

#: Bytes that can't be in a term: ASCII other than letters and digits. All non-ASCII characters belong to terms.
NOT_IN_TERMS = (_BYTES < 128) & ~np.isin(_BYTES, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))

_LOWER = np.where(np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), _BYTES + 32, _BYTES).astype(np.uint8)
_BYTE_VALUES = np.random.default_rng(3).integers(0, 2 ** 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2 ** 64))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([[np.uint64(1)], np.full(count, base)]).cumprod(dtype=np.uint64)
                 for base in (_ODD, _INVERSE))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Stretches:
    """Hashes of any stretches of a sequence of 64-bit values, from running sums. Equal stretches have
    equal hashes, wherever they stand and in whichever sequence."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(1 << max(20, len(values).bit_length()))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(values * up[: len(values)], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[end] - self._sums[start]) * self._down[start])


class Words:
    """The words of some UTF-8 texts: ``hashes`` of all words in order, and in ``first`` the number of
    the first word of each text (one more entry than texts)."""

    def __init__(self, texts: list[bytes], between: np.ndarray = WHITE_SPACE, lower: bool = False):
        data = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
        if lower:
            data = _LOWER[data]
        gap = between[data]
        starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        self.first = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
        self.hashes = Stretches(_BYTE_VALUES[data])(starts, ends)


def terms(texts: list[bytes]) -> Words:
    """Runs of letters, digits and non-ASCII characters, with A to Z in lower case."""
    return Words(texts, NOT_IN_TERMS, lower=True)
