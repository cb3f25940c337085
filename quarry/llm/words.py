"""Word and shingle hashes of whole texts, computed on byte arrays.

Words are runs of bytes other than space and \\x09-\\x0D, with A-Z lower-cased.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

_SPACE = re.compile(rb"[ \t-\r]")
_PART = 1 << 20  # bytes hashed at a time, up to the next space
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUE[[32, 9, 10, 11, 12, 13]] = 0
_WORD_BYTE = _VALUE != 0


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _hash_part(raw: bytes) -> np.ndarray:
    data = np.frombuffer(raw, np.uint8)
    inside = _WORD_BYTE[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if inside[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(max(_PART // 16, 1 << (len(data) - 1).bit_length()))
    sums = np.add.reduceat(_VALUE[data] * up[: len(data)], starts)
    return mixed(sums * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in text order; none for null or blank texts."""
    raw = (text or "").encode().lower()
    if len(raw) <= _PART:
        return _hash_part(raw) if raw else np.empty(0, np.uint64)
    found, at = [], 0
    while at < len(raw):
        space = _SPACE.search(raw, at + _PART)
        end = space.start() if space else len(raw)
        found.append(_hash_part(raw[at:end]))
        at = end
    return np.concatenate(found)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` consecutive words.

    A text with fewer words gives its whole sequence as one shingle, a text without words none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k: len(words) - size + 1 + k]
        total ^= total >> np.uint64(32)
    return np.unique(mixed(total))
