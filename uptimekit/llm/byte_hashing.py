"""Vectorized hashing of words and byte strings over blocks of many texts.

A running polynomial hash of all bytes in a block gives the hash of any
stretch of it by one subtraction, so words, word sequences and fixed-length
windows cost a few array operations however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_240_101)).integers(0, 1 << 64, 256, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
# Everything but ASCII letters, ASCII digits and the bytes of other characters.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for at least ``n`` places."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used alone."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A non-null string column as (first row, text offsets, bytes), in blocks of about 1 MB.

    A text longer than that is a block of its own.
    """
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1, row + 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix hashes: entry i covers the first i bytes."""
    up, _ = _power_table(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=out[1:])
    return out


def stretch_hash(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the bytes between ``start`` and ``end``, equal for equal bytes anywhere."""
    _, down = _power_table(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words between ``breaks``, and each text's first word."""
    data = _LOWER[data]
    word = ~breaks[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return stretch_hash(running_hash(data), starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as the only shingle,
    one without words has none.
    """
    words, first = word_hashes(data, offsets)
    factors = [np.uint64(pow(_BASE, 2 * k + 3, 1 << 64)) for k in range(size)]
    joined = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k, factor in enumerate(factors):
        joined += words[k : k + len(joined)] * factor
    joined = mix(joined)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            shingles = np.sort(joined[a : b - size + 1])
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]
        elif b > a:
            whole = np.uint64(b - a)
            for w, factor in zip(words[a:b], factors):
                whole = np.multiply(w ^ whole, factor)
            yield mix(np.array([whole], np.uint64))
        else:
            yield joined[:0]
