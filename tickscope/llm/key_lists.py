"""Many 64-bit keys in few bytes, dealt into parts by their value.

A shuffle of one row per key moves the row's frame along with each key. Here a row
holds all the keys of a block that fall into one part: sorted, as the gaps between
them, in as few bytes as the widest gap needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PART_BITS = 11      # a task handles one of the 2,048 parts at a time
BLOCK_KEYS = 1 << 21
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = np.uint64(pow(_SPREAD, -1, 1 << 64))
_REST = np.uint64(64 - PART_BITS)


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers: their width in bytes, then the lowest byte of each, the next one of each, and so on."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes | pa.Buffer) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    data = np.frombuffer(data, np.uint8)
    width = int(data[0])
    numbers = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    numbers[:, :width] = data[1:].reshape(width, -1).T
    return numbers.view("<u8").ravel()


def deal(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys`` as the lists hold them, and the keys in that order, as the lists see them."""
    spread = keys.view(np.uint64) * np.uint64(_SPREAD)
    order = np.argsort(spread)
    return order, spread[order]


def lists(spread: np.ndarray) -> Iterator[tuple[int, slice, bytes]]:
    """(part, its place in ``spread``, its packed keys) for sorted keys from ``deal``."""
    parts = (spread >> _REST).astype(np.int64)
    bounds = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
    gaps = np.diff(spread, prepend=np.uint64(0))
    gaps[bounds[:-1]] = spread[bounds[:-1]] & np.uint64((1 << (64 - PART_BITS)) - 1)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield int(parts[a]), slice(a, b), pack(gaps[a:b])


def keys_of(data: bytes | pa.Buffer) -> np.ndarray:
    """The sorted keys of one list, without their part."""
    return np.cumsum(unpack(data), dtype=np.uint64)


def original(part: int, keys: np.ndarray) -> np.ndarray:
    """The keys as they were before ``deal``."""
    return ((keys | np.uint64(part) << _REST) * _GATHER).view(np.int64)


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """(part, all its rows), for batches that come sorted by their first column, the part."""
    held, current = [], None
    for batch in batches:
        parts = batch.column(0).to_numpy()
        bounds = np.flatnonzero(np.diff(parts, prepend=-1, append=-1)).tolist()
        for a, b in zip(bounds[:-1], bounds[1:]):
            if parts[a] != current and held:
                yield current, pa.Table.from_batches(held)
                held = []
            current = int(parts[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield current, pa.Table.from_batches(held)
