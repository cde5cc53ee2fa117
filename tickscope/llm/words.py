"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions work on the bytes of a batch of
UTF-8 texts laid end to end, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 1 << 12


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(20240517).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


WORD_CODES = {flag: _byte_codes(flag) for flag in (False, True)}
BYTE_CODES = WORD_CODES[False]


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    low = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_STEP - 1, base, np.uint64)]), dtype=np.uint64)
    blocks = -(-n // _STEP)
    high = np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(blocks - 1, 0), pow(base, _STEP, 2**64), np.uint64)]),
                      dtype=np.uint64)
    return (high[:, None] * low[None, :]).ravel()[:n]


_INVERSE = pow(_BASE, -1, 2**64)
_FORWARD, _BACKWARD = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: (index of the first text, bytes, offsets of each text and the end).

    A null text is empty. A block holds about ``limit`` bytes, or one longer text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, value_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(value_buffer, np.uint8) if value_buffer and value_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of its text."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(offsets, starts, "right") - 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    n = len(data)
    forward, backward = (_FORWARD, _BACKWARD) if n <= BLOCK_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[data] * forward[:n], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * backward[np.minimum(starts, max(n - 1, 0))] + (ends - starts).astype(np.uint64))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
    return hash_spans(data, starts, ends, WORD_CODES[lower])


def hash_windows(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of the first word of each."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(words) - size + 1
    at = np.flatnonzero(owner[:n] == owner[size - 1:])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = mix(total + words[at + k] + np.uint64(k + 1))
    return total, at
