"""Vectorised 64-bit hashes of the words of a text."""

from __future__ import annotations

import numpy as np

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(1 << 14, 1 << int(n - 1).bit_length())
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                      for b in (BASE, INVERSE_BASE)]
    return _powers[0][:n], _powers[1][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per span of bytes; equal spans hash alike wherever they stand."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes that are not spaces."""
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = IS_SPACE[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str) -> np.ndarray:
    """The hash of each word, in text order, with A-Z folded to a-z."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    return span_hashes(data, *word_spans(data)) if len(data) else np.zeros(0, np.uint64)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words.

    A text with fewer words has its whole word sequence as the only shingle; a
    text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = words[:len(words) - width + 1].copy()
    for k in range(1, width):
        runs = mixed(runs + np.uint64(k)) + words[k:len(words) - width + 1 + k]
    return np.unique(mixed(runs + np.uint64(width)))
