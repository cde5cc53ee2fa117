"""Packing tokenized documents into training sequences of fixed length.

Documents become token ids; those longer than a sequence are cut into pieces. The
pieces are packed best-two-fit: a sequence is filled greedily with the longest
piece that fits, and when nothing fits any more its smallest piece gives way to two
others that fill the widened gap more tightly. Pieces are packed in groups of many
thousands, each in one task; a group leaves at most a few part-filled sequences.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickscope.session import fresh_dir

VOCABULARY = "byte_bpe_50k"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP_PIECES = 50_000
LONG_SPACE = 20_000


@functools.lru_cache(maxsize=2)
def encoder(folder: str):
    """A function from a text to its ids in the vocabulary of ``byte_bpe_50k.json``.

    The rank file of the same vocabulary encodes about five times faster. Texts that hold the string of
    a special token go to the tokenizer itself, which decides what that string means; so do texts with a very
    long run of white space, on which the faster encoder fails.
    """
    import tiktoken
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(os.path.join(folder, f"{VOCABULARY}.json"))
    special = [token.content for token in own.get_added_tokens_decoder().values()]
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    wide = re.compile(rf"\s{{{LONG_SPACE}}}")
    fast = tiktoken.Encoding(VOCABULARY, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(x in text for x in special) or (len(text) > LONG_SPACE and wide.search(text)):
            return own.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)
    return encode


def token_pieces(docs: DataFrame, length: int, tokenizer_dir: str, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids, then ``end_id``, cut to ``length``.

    Only documents with more than ``length`` ids are cut; all pieces but the first are full.
    """
    def pieces(batches):
        encode = encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                rows += [(k, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            at, n, start, size, crc = (np.array(x, np.int64) for x in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(n.astype(np.int32)), *map(pa.array, (start, size, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, best-two-fit. Every length is 1 to ``size``.

    The stock of unpacked lengths is one big integer with a bit for each length at hand, and a second
    with the bits reversed: shifting one against the other shows all pairs with a given sum.
    """
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(size + 1), "right").tolist()
    begins = [0, *ends[:-1]]
    stock = mirror = 0
    for n in range(1, size + 1):
        if begins[n] < ends[n]:
            stock |= 1 << n
            mirror |= 1 << (size - n)
    bins: list[list[int]] = []

    def take(n: int) -> int:
        nonlocal stock, mirror
        ends[n] -= 1
        if begins[n] == ends[n]:
            stock ^= 1 << n
            mirror ^= 1 << (size - n)
        return int(order[ends[n]])

    def put_back(n: int) -> None:
        nonlocal stock, mirror
        stock |= 1 << n
        mirror |= 1 << (size - n)
        ends[n] += 1

    def pair(low: int, high: int) -> tuple[int, int] | None:
        """Two lengths at hand with the largest sum in (low, high]."""
        for total in range(high, low, -1):
            both = stock & (mirror >> (size - total))
            while both:
                a = both.bit_length() - 1
                b = total - a
                if a != b or ends[a] - begins[a] > 1:
                    return a, b
                both ^= 1 << a
        return None

    while stock:
        gap, items, smallest = size, [], 0
        while fits := stock & ((2 << gap) - 1):
            smallest = fits.bit_length() - 1
            items.append(take(smallest))
            gap -= smallest
        if gap and len(items) > 1 and (two := pair(smallest, gap + smallest)):
            swapped = items.pop()
            items += [take(two[0]), take(two[1])]
            put_back(smallest)
            order[ends[smallest] - 1] = swapped
        bins.append(items)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for n, items in enumerate(bins):
        sequence[items] = n
        offset[items] = np.concatenate([[0], np.cumsum(lengths[items])[:-1]])
    return sequence, offset


def pack_documents(docs: DataFrame, length: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of at most ``length`` tokens as the method finds.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece. A null text
    counts as empty and is the end token alone; a row that repeats a doc_id is packed again. The folder
    ``tokenizer_dir`` (by default TOKENIZER_DIR) must hold the vocabulary files on every machine.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "pieces")
    token_pieces(docs, length, tokenizer_dir or os.environ["TOKENIZER_DIR"]).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = max(1, -(-pieces.where(F.col("length") < length).count() // GROUP_PIECES))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        group = table.column("group")[0].as_py() if len(table) else 0
        sequence, offset = pack_lengths(table.column("length").to_numpy(), length)
        return table.drop_columns(["row", "group"]).append_column("sequence_id", pa.array(sequence * groups + group)) \
            .append_column("offset", pa.array(offset))

    shape = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    part = (pieces.where(F.col("length") < length).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
            .groupBy("group").applyInArrow(pack, shape))
    full = pieces.where(F.col("length") == length).withColumns(
        {"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("bigint")}).drop("row")
    return part.unionByName(full)
