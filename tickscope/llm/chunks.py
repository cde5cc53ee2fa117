"""Removal of passages that other documents hold too, by content-defined chunks.

A gear hash rolls over the bytes of every text; where it meets a pattern at a
word break, a chunk ends. The pattern depends on the last sixteen bytes only, so
an insertion moves the chunk borders near it and no others, and a passage yields
the same chunks wherever it stands. A chunk is too short to tell a passage from
common phrases, so each is digested together with those after it that make up
enough words. Such a run found in several documents stays in the one with the
smallest id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickscope.llm.words import BYTE_CODES, hash_spans, split_words, text_blocks

MIN_BYTES = 8
PATTERN = np.uint64(0xC000)   # two bits that the last sixteen bytes decide


def chunk_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start bytes of the chunks of a block of texts. Chunks tile each text; borders follow white space or
    stand before an ideograph."""
    if not len(data):
        return np.zeros(0, np.int64)
    gear = BYTE_CODES[data]
    texts = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    for step in (1, 2, 4, 8):
        rolled = gear.copy()
        rolled[step:] += gear[:-step] << np.uint64(step)
        opening = (texts[:, None] + np.arange(step)).ravel()     # nothing rolls in from the text before
        opening = opening[opening < len(data)]
        rolled[opening] = gear[opening]
        gear = rolled
    space = (data == 32) | ((data >= 9) & (data <= 13))
    free = space[:-1] & ~space[1:] | (data[1:] >= 0xE3) & (data[1:] <= 0xED)
    found = np.flatnonzero(free & ((gear[:-1] & PATTERN) == 0)) + 1
    marks = np.union1d(found, texts)
    firsts = np.isin(marks, texts, assume_unique=True).tolist()
    kept, last = [], -MIN_BYTES
    for mark, first in zip(marks.tolist(), firsts):
        if first or mark - last >= MIN_BYTES:
            kept.append(mark)
            last = mark
    return np.array(kept, np.int64)


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start bytes of the words of texts. In scripts written without spaces, each ideograph or kana is a word."""
    lead, second = data[:-1], data[1:]
    signs = (lead >= 0xE4) & (lead <= 0xE9) | (lead == 0xE3) & (second >= 0x81) | (lead == 0xF0) & (second >= 0xA0)
    return np.union1d(split_words(data, offsets)[0], np.flatnonzero(signs))


def chunk_runs(data: np.ndarray, offsets: np.ndarray, min_words: int):
    """Chunk starts and ends, and runs of chunks: index of the first and last chunk, and a digest of all their bytes.

    A run starts at every chunk with ``min_words`` words from it to the end of its text, and ends where it has so many. A
    text's last run is given once more up to the end of the text, so that whole copies agree to the end.
    """
    starts = chunk_borders(data, offsets)
    ends = np.append(starts[1:], len(data)).astype(np.int64) if len(starts) else starts
    words = _word_starts(data, offsets)
    upto = np.searchsorted(words, ends)         # words that start before the end of each chunk
    first = np.arange(len(starts))
    last = np.searchsorted(upto, np.searchsorted(words, starts) + min_words)
    owner = np.searchsorted(offsets, starts, "right") - 1
    inside = last < len(starts)
    inside[inside] = owner[last[inside]] == owner[inside]
    first, last = first[inside], last[inside]
    final = np.flatnonzero(np.diff(owner[first], append=-1))
    first = np.append(first, first[final])
    last = np.append(last, np.searchsorted(owner, owner[first[len(last):]], "right") - 1)
    return starts, ends, first, last, hash_spans(data, starts[first], ends[last])


def _digests(min_words: int):
    def digests(batches):
        for batch in batches:
            ids = batch.column(0)
            for text, data, offsets in text_blocks(batch.column(1)):
                starts, _, first, _, found = chunk_runs(data, offsets, min_words)
                owner = np.searchsorted(offsets, starts[first], "right") - 1
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(text + owner)), pa.array(found.view(np.int64))],
                                                 ["doc_id", "digest"])
    return digests


def _cut(text: bytes, flagged: np.ndarray, min_words: int) -> tuple[bytes, int, int]:
    """The text without its flagged runs of chunks, the words removed and the passages removed."""
    data = np.frombuffer(text, np.uint8)
    offsets = np.array([0, len(data)], np.int64)
    starts, ends, first, last, digests = chunk_runs(data, offsets, min_words)
    shared = np.isin(digests.view(np.int64), flagged)
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, first[shared], 1)
    np.add.at(edges, last[shared] + 1, -1)
    covered = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    words = _word_starts(data, offsets)
    parts, done, removed, passages = [], 0, 0, 0
    for a, b in np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2):
        begin, end = int(starts[a]), int(ends[b - 1])
        parts.append(text[done:begin])
        done, passages = end, passages + 1
        removed += int(np.searchsorted(words, end) - np.searchsorted(words, begin))
    return b"".join([*parts, text[done:]]), removed, passages


def remove_shared_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with every passage cut that a document with a smaller doc_id holds too.

    A passage is a run of chunks of at least ``min_words`` words that stands word for word in the other document; an
    ideograph or kana counts as a word. ``text`` loses such passages and is otherwise unchanged, byte for byte;
    removed_words and removed_passages are added. All rows and other columns stay. A null text stays null, a text
    that is a whole copy becomes empty, and repeats inside one document stay. Rows with a null doc_id are left as
    they are; rows that repeat a doc_id count as one document, so they don't cut each other.
    """
    docs = docs.drop("removed_words", "removed_passages")
    extra = "flagged" + "_" * max(map(len, docs.columns))       # a name that no column has
    pairs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL").mapInArrow(
        _digests(min_words), "doc_id bigint, digest bigint")
    shared = pairs.groupBy("digest").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last")).where(
        "keeper < last").drop("last")
    flagged = (pairs.join(shared, "digest").where("doc_id <> keeper").groupBy("doc_id")
               .agg(F.collect_set("digest").alias("digests")).select(F.struct("doc_id", "digests").alias(extra)))
    joined = docs.join(flagged, docs["doc_id"].cast("bigint") == F.col(extra)["doc_id"], "left").withColumn(
        extra, F.col(extra)["digests"])
    names = docs.columns
    at = names.index("text")

    def cut(batches):
        for batch in batches:
            texts, flags = batch.column(at), batch.column(len(names))
            out, words, passages = [], [], []
            for k in range(len(texts)):
                if flags[k].is_valid and texts[k].is_valid and len(texts[k].as_buffer()):
                    text, n, m = _cut(texts[k].as_buffer().to_pybytes(), flags[k].values.to_numpy(), min_words)
                    out.append(text.decode())
                else:
                    out.append(texts[k].as_py())
                    n = m = 0
                words.append(n)
                passages.append(m)
            columns = [batch.column(k) for k in range(len(names))]
            columns[at] = pa.array(out, texts.type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.int64()), pa.array(passages, pa.int64())],
                                             [*names, "removed_words", "removed_passages"])

    shape = docs.schema.add("removed_words", "long").add("removed_passages", "long")
    return joined.select(*names, extra).mapInArrow(cut, shape)
