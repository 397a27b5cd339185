"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than ASCII white space, with A-Z lowered, so UTF-8 text needs no decoding. A
word's hash is a difference of two prefix sums of a polynomial over all bytes of the batch, which needs no
loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_SIGNS = _SPACE.copy()
_SIGNS[[b for b in range(128) if not chr(b).isalnum()]] = True
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


class Words(NamedTuple):
    """The words of a batch in order: hash, index of their text, first byte and end in ``data``; words per text."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    per_text: np.ndarray
    data: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, 1 << 16), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: Sequence[str | None], limit: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with at most ``limit`` characters together, or one longer text."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if isinstance(t, str) else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


class Recent(dict):
    """Results for short texts, at most ``limit`` of them, without those that were not asked for in a while.

    Results for texts of over 64 characters are kept until the next question only.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.limit, self.older, self.long = limit, {}, []

    def missing(self, wanted: set[str]) -> list[str]:
        """Have the known results of ``wanted`` at hand; returns the texts whose results the caller is to add."""
        for text in self.long:
            self.pop(text, None)
        new = [t for t in wanted if t not in self]
        if len(self) + len(new) > self.limit // 2:
            self.older = dict(self)
            self.clear()
            new = list(wanted)
        older = self.older
        self.update((t, older[t]) for t in new if t in older)
        new = [t for t in new if t not in older]
        self.long = [t for t in new if len(t) > 64]
        return new


def utf8(text: str | None) -> bytes:
    """Bytes of a text; null is empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def words(texts: Sequence[str | None], signs: bool = True) -> Words:
    """All words of the texts. Null and empty texts have none. Without ``signs``, ASCII punctuation separates words too."""
    blobs = [utf8(t) for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join([b"", *blobs, b""]), np.uint8)]
    space = (_SPACE if signs else _SIGNS)[data]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(data))[start])
    last = np.cumsum([len(b) + 1 for b in blobs], dtype=np.int64)
    text = np.searchsorted(last, start, "right")
    return Words(hashes, text, start, end, np.bincount(text, minlength=len(blobs)), data)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the index of each run's first word.

    A text with fewer words gives its whole sequence as one run; one without words gives none.
    """
    n = len(w.hashes)
    out = w.hashes * _STEP
    factor = _STEP
    for j in range(1, min(size, n)):
        with np.errstate(over="ignore"):
            factor = factor * _STEP
        out[: n - j] += np.where(w.text[j:] == w.text[: n - j], w.hashes[j:] * factor, np.uint64(0))
    first = np.cumsum(w.per_text) - w.per_text
    place = np.arange(n) - first[w.text]
    at = np.flatnonzero((place == 0) | (place <= w.per_text[w.text] - size))
    return mixed(out[at]), at
