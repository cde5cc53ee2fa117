"""Benchmark passages in documents, found by Wu-Manber search over words.

Every ten words in a row of a benchmark item are a pattern. A table over blocks of three words says
how far the search may skip at each place; only where a pattern's last block stands are the patterns
with that end (and the same start) looked up and compared with the text itself. The patterns are
broadcast in blocks of a fixed size, each with a pass over the documents of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickscope.llm.scratch import Scratch
from tickscope.llm.words import hash_words, mix, split_words, text_blocks

WINDOW_WORDS = 10
BLOCK_WORDS = 3
PATTERNS_PER_PASS = 500_000
LANE = 256
# Bytes of words, A-Z as a-z: digits, letters and all that is not ASCII. The others become spaces.
_CLEAN = np.full(256, 32, np.uint8)
_CLEAN[48:58], _CLEAN[97:123], _CLEAN[65:91] = np.arange(48, 58), np.arange(97, 123), np.arange(97, 123)
_CLEAN[128:] = np.arange(128, 256)


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(item, window): every ``size`` words in a row of each item, or all words of a shorter one."""
    def windows(batches):
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _CLEAN[np.frombuffer((text or "").encode(), np.uint8)].tobytes().decode().split(" ")
                words = [w for w in words if w]
                last = max(len(words) - size, 0) + 1 if words else 0
                for first in range(0, last, 10_000):
                    rows = [" ".join(words[k:k + size]) for k in range(first, min(first + 10_000, last))]
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(rows), pa.string()), pa.array(rows)],
                                                     ["item", "window"])

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return named.mapInArrow(windows, "item string, window string").distinct()


def _block_hash(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on."""
    total = np.zeros(len(at), np.uint64)
    for k in range(length):
        total = mix(total + words[at + k] + np.uint64(k + 1))
    return total


class Patterns:
    """Patterns of one length in words: skips by block, and the patterns by their last and first block."""

    def __init__(self, windows: list[str], items: list[list[str]], length: int):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        words = np.concatenate([hash_words(data, *split_words(data, offsets)[:2])
                                for _, data, offsets in text_blocks(pa.array(windows))])
        starts = np.arange(len(windows)) * length
        last = length - self.block
        self.mask = np.uint64((1 << max(12, (4 * len(words)).bit_length())) - 1)
        self.skips = np.full(int(self.mask) + 1, last + 1, np.uint8 if length < 255 else np.int64)
        for k in range(last + 1):
            slots = (_block_hash(words, starts + k, self.block) & self.mask).astype(np.int64)
            self.skips[slots] = np.minimum(self.skips[slots], last - k)
        keys = self.bucket(words, starts)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.windows = [windows[k].encode() for k in order]
        self.items = [items[k] for k in order]

    def bucket(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return mix(_block_hash(words, starts + (self.length - self.block), self.block) * np.uint64(3)
                   + _block_hash(words, starts, self.block))

    def candidates(self, words: np.ndarray, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """First words of the places that may hold a pattern. Text k has the words heads[k] to tails[k] - 1.

        Many places move on side by side, each inside its own stretch of a text.
        """
        places = np.maximum(tails - heads - self.length + 1, 0)
        lanes = -(-places // LANE)
        text = np.repeat(np.arange(len(heads)), lanes)
        number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = heads[text] + number * LANE
        limit = np.minimum(at + LANE, heads[text] + places[text])
        last, found = self.length - self.block, []
        while len(at):
            skip = self.skips[(_block_hash(words, at + last, self.block) & self.mask).astype(np.int64)]
            found.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            inside = at < limit
            at, limit = at[inside], limit[inside]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def occurrences(self, data, starts, ends, words, heads, tails) -> Iterator[tuple[int, list[str]]]:
        """(first word, items) of every place whose text equals a pattern."""
        at = self.candidates(words, heads, tails)
        keys = self.bucket(words, at)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        for k in np.flatnonzero(low < high):
            first = int(at[k])
            text = b" ".join(data[starts[first]:ends[first + self.length - 1]].tobytes().split())
            for pattern in range(low[k], high[k]):
                if self.windows[pattern] == text:
                    yield first, self.items[pattern]


def _tables(windows: pa.Table) -> list[Patterns]:
    """Search tables of (window, items), one for each length in words."""
    by_length: dict[int, tuple[list, list]] = {}
    for window, items in zip(windows.column(0).to_pylist(), windows.column(1).to_pylist()):
        texts, names = by_length.setdefault(window.count(" ") + 1, ([], []))
        texts.append(window)
        names.append(items)
    return [Patterns(texts, names, length) for length, (texts, names) in by_length.items()]


def _search(texts: pa.Array, tables: list[Patterns]) -> tuple[np.ndarray, list, list]:
    """Per text: its number of words, its hit words as packed bits (None without any) and the items found."""
    counts, hits, items = np.zeros(len(texts), np.int64), [None] * len(texts), [[] for _ in range(len(texts))]
    for first, data, offsets in text_blocks(texts):
        data = _CLEAN[data]
        starts, ends, owner = split_words(data, offsets)
        words = hash_words(data, starts, ends)
        bounds = np.searchsorted(owner, np.arange(len(offsets)))
        counts[first:first + len(offsets) - 1] = np.diff(bounds)
        edges, found = np.zeros(len(words) + 1, np.int64), {}
        for table in tables:
            for at, names in table.occurrences(data, starts, ends, words, bounds[:-1], bounds[1:]):
                edges[at] += 1
                edges[at + table.length] -= 1
                found.setdefault(int(owner[at]), set()).update(names)
        hit = np.cumsum(edges[:-1]) > 0
        for k, names in found.items():
            hits[first + k] = np.packbits(hit[bounds[k]:bounds[k + 1]]).tobytes()
            items[first + k] = sorted(names)
    return counts, hits, items


def _search_pass(tables, last: bool):
    """A batch function that adds what these tables find to what earlier passes found."""
    def search(batches):
        for batch in batches:
            counts, hits, found = _search(batch.column("text"), tables.value)
            for n, bits in enumerate(batch.column("hits").to_pylist()):
                if bits:
                    hits[n] = bytes(a | b for a, b in zip(bits, hits[n])) if hits[n] else bits
                    found[n] = sorted({*found[n], *batch.column("items")[n].as_py()})
            n_hit = [int.from_bytes(bits).bit_count() if bits else 0 for bits in hits]
            text = pa.nulls(len(batch), pa.string()) if last else batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), text, pa.array(counts), pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()),
                 pa.array(found, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "n_hit", "hits", "items"])
    return search


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS,
                  patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """Which words of each document stand in a passage that a benchmark item holds too.

    ``docs`` has doc_id and text, ``items`` item_id and text. Words are runs of digits, letters and characters
    beyond ASCII, with A-Z as a-z. A passage is ``size`` words in a row, or all words of a shorter item.
    Returns (doc_id, n_words, n_hit, items, contaminated), one row per input row, repeated ones included;
    ``items`` are the ids found, as sorted texts. A null text has no words, an item without words is never
    found, and one without an id goes by the empty text. Other columns are left out.
    """
    spark = docs.sparkSession
    work, searched = Scratch(spark), Scratch(spark)
    windows = work.store(item_windows(items, size).groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")),
                         "windows")
    passes = max(1, -(-windows.count() // patterns_per_pass))
    part = F.pmod(F.xxhash64("window"), F.lit(passes))
    shape = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words bigint, n_hit bigint, "
             "hits binary, items array<string>")
    state = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.lit(None).cast("binary").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    for k in range(passes):
        tables = spark.sparkContext.broadcast(_tables(windows.where(part == k).toArrow()))
        state = state.mapInArrow(_search_pass(tables, last=k == passes - 1), shape)
        if k < passes - 1:
            state = searched.store(state, "searched")
    work.clear()
    found = state.select("doc_id", "n_words", "n_hit", "items", (F.col("n_hit") > 0).alias("contaminated"))
    return searched.finish(found, "contaminated") if searched.paths else found
