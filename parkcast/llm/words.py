"""Vectorised hashing of words and word n-grams over raw UTF-8 bytes.

A word's hash is a polynomial over its bytes modulo 2**64.  Prefix sums give
the hash of every word of a slice of texts at once, without a Python object
per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[int, np.ndarray] = {}

#: Byte classes: 0 white space, 1 anything else.
SPACED = np.ones(256, np.uint8)
SPACED[[9, 10, 11, 12, 13, 32]] = 0
#: Byte classes: 0 white space, 1 letters, digits and all of a non-ASCII character, 2 other ASCII.
SHAPED = np.full(256, 2, np.uint8)
SHAPED[[9, 10, 11, 12, 13, 32]] = 0
SHAPED[128:] = 1
SHAPED[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1); kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 1 << 22:
            _powers[int(base)] = known
    return known[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins (one more at the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if texts.type == pa.string() else np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def span_hashes(raw: np.ndarray, at: np.ndarray, end: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """The hash of each run of bytes from ``at`` to before ``end``; ``fold`` maps bytes before they are hashed."""
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((fold[raw] if fold is not None else raw).astype(np.uint64) * _power(_BASE, len(raw)), out=total[1:])
    return mix((total[end] - total[at]) * _power(_INVERSE, len(raw))[at] + (end - at).astype(np.uint64))


def word_hashes(texts: pa.Array, classes: np.ndarray, fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and where each text's words begin (one more at the end).

    A word is a maximal run of bytes of one class other than 0 within a text;
    ``fold`` maps bytes before they are hashed."""
    raw, starts = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    kind = classes[raw]
    edge = np.empty(len(raw), bool)
    edge[0] = True
    np.not_equal(kind[1:], kind[:-1], out=edge[1:])
    edge[starts[:-1][starts[:-1] < len(raw)]] = True
    at = np.flatnonzero(edge)
    end = np.append(at[1:], len(raw))
    real = kind[at] > 0
    at, end = at[real], end[real]
    return span_hashes(raw, at, end, fold), np.searchsorted(at, starts).astype(np.int64)


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows that lie within one text, and where each text's windows begin."""
    count = np.diff(first)
    windows = np.maximum(count - n + 1, 0)
    begins = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], windows)
    out = np.full(len(at), np.uint64(n), np.uint64)
    for i in range(n):
        out = mix(out * _BASE + words[at + i])
    return out, begins
