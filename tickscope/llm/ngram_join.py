"""Similarity join of documents on their word n-grams, and the groups it forms.

The documents are the rows and the n-grams the columns of a sparse 0/1 matrix M.
Two documents link when the cell of M x M' that counts their common n-grams is a
large enough part of their union. The product is never formed whole:

* Rows with equal n-gram sets are one row.
* Columns are ordered from rare to frequent. A row of n n-grams can only link
  through its first n - ceil(s * n) + 1 columns (s: the similarity), so the
  first pass multiplies that narrow block of columns only, and a cell is dropped
  when the two row sizes, or the places of the common column, leave too little
  room for the overlap it needs.
* Each row has a sketch of 1,024 bits, which bounds the overlap of two rows from
  above. Cells whose bound is too low are dropped before any whole row is read.
* The cells that are left are counted over all columns, batch by batch.

Rows that share a column are first compared with one central row of that column,
which joins whole families of near copies with one comparison each. Only rows
outside the central row's group are then compared with the others of the column,
so a family holding a third of all documents never forms all its pairs, and no
link between groups is missed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickscope.llm.components import components
from tickscope.llm.scratch import Scratch
from tickscope.llm.words import hash_windows, hash_words, mix, split_words, text_blocks

CELLS = 1 << 22   # counters of the column frequencies
SLICE = 1 << 16
BITMAP = 1 << 27    # bits of the filter that finds documents by id
SKETCH_BITS = 10    # a sketch has two to the power of this many bits


def document_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's set of n-gram hashes, sorted. A text of fewer words has its whole word sequence as one n-gram."""
    for _, data, offsets in text_blocks(texts):
        starts, ends, owner = split_words(data, offsets)
        words = hash_words(data, starts, ends, lower=True)
        grams, at = hash_windows(words, owner, size)
        n_texts = len(offsets) - 1
        first = np.searchsorted(owner, np.arange(n_texts + 1))
        cut = np.searchsorted(owner[at], np.arange(n_texts + 1))
        for k in range(n_texts):
            if cut[k] < cut[k + 1]:
                yield np.unique(grams[cut[k]:cut[k + 1]])
            else:
                total = np.zeros(min(1, first[k + 1] - first[k]), np.uint64)
                for word in words[first[k]:first[k + 1]]:
                    total = mix(total + word)
                yield total


def _column_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How frequent each column is, as the power of two of a counter it shares with others (4 MB at any input size)."""
    parts = max(1, docs.rdd.getNumPartitions())
    salts = math.isqrt(parts) + 1

    def count(batches):
        import os
        totals = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for grams in document_sets(batch.column(0), size):
                np.add.at(totals, (grams & np.uint64(CELLS - 1)).astype(np.int64), 1)
        from pyspark import TaskContext
        salt = TaskContext.get().partitionId() % salts
        slices = [zlib.compress(totals[i:i + SLICE].tobytes(), 1) for i in range(0, CELLS, SLICE)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(len(slices)), pa.int32()),
                                          "salt": pa.array([salt] * len(slices), pa.int32()),
                                          "counts": pa.array(slices, pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.uint64)
        for x in table.column("counts"):
            total += np.frombuffer(zlib.decompress(x.as_py()), np.uint32)
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pa.table({"part": table.column("part")[:1], "salt": table.column("salt")[:1],
                         "counts": pa.array([zlib.compress(total.tobytes(), 1)], pa.binary())})

    shape = "part int, salt int, counts binary"
    sums = (docs.select("text").mapInArrow(count, shape)
            .groupBy("part", "salt").applyInArrow(add, shape)
            .groupBy("part").applyInArrow(add, shape))
    table = np.zeros(CELLS, np.uint8)
    for row in sums.toLocalIterator():
        counts = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
        table[row["part"] * SLICE:(row["part"] + 1) * SLICE] = np.rint(4 * np.log2(1.0 + counts)).astype(np.uint8)
    return table


def sketch(grams: np.ndarray) -> np.ndarray:
    """Whether each bit's share of a set of n-grams is odd, as 64-bit words.

    An n-gram that two sets have in common turns the same bit of both, so their sketches differ in no more bits than
    the sets differ in n-grams.
    """
    places = (grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(places, minlength=1 << SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(docs: DataFrame, size: int, percent: int, ranks) -> DataFrame:
    """Per document: set size, digest and sketch of the set, its leading columns from rare to frequent, and how frequent they are."""
    def profile(batches):
        for batch in batches:
            n, high, low, lead, weight, bits = [], [], [], [], [], []
            for grams in document_sets(batch.column(1), size):
                n.append(len(grams))
                high.append(int(mix(grams).sum(dtype=np.uint64).view(np.int64)) if len(grams) else 0)
                low.append(int(mix(grams * np.uint64(3) + np.uint64(7)).sum(dtype=np.uint64).view(np.int64)))
                rank = ranks.value[(grams & np.uint64(CELLS - 1)).astype(np.int64)]
                keep = len(grams) - -(-len(grams) * percent // 100) + 1 if len(grams) > 1 else 0
                order = np.lexsort((grams, rank))[:keep]
                lead.append(grams[order].view(np.int64))
                weight.append(int(rank[order].sum()))
                bits.append(sketch(grams))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(lead, pa.list_(pa.int64())), pa.array(weight, pa.int64()), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n", "high", "low", "lead", "weight", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        profile, "doc_id bigint, n bigint, high bigint, low bigint, lead array<bigint>, weight bigint, sketch array<bigint>")


def possible_pairs(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose sketches leave room for an overlap of ``percent`` of their union. No similar pair is lost."""
    both = pairs
    for side in ("a", "b"):
        both = both.join(profiles.where("n > 0").select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"),
                                                        F.col("sketch").alias(f"sketch_{side}")), side)
    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                            lambda total, x: total + x)
    total = F.col("n_a") + F.col("n_b")
    return both.where((total - differing) * (100 + percent) >= total * (2 * percent)).select("a", "b").distinct()


def _sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, grams) of the documents named in ``ids``, and of a few others.

    The ids become a bitmap of fixed size that every reading task holds, so no text is shuffled to find them. With
    very many ids it lets more documents through, which costs work and changes no result.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP))
    words = (ids.select(place.alias("place")).selectExpr("place DIV 64 AS word", "shiftleft(1L, CAST(place % 64 AS INT)) AS bit")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(BITMAP // 64, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def build(batches):
        for batch in batches:
            at = batch.column(2).to_numpy()
            wanted = (shared.value[at // 64] >> (at % 64)) & 1 == 1
            batch = batch.filter(pa.array(wanted))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.tobytes() for x in document_sets(batch.column(1), size)], pa.binary())],
                ["doc_id", "grams"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
            .select("doc_id", "text", place).mapInArrow(build, "doc_id bigint, grams binary"))


def _links(work: Scratch, docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose overlap, counted over all columns, is at least ``percent`` of their union."""
    def count(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = []
            for k in range(len(left)):
                x = np.frombuffer(left[k].as_buffer(), np.uint64)
                y = np.frombuffer(right[k].as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sets = work.store(_sets(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), size), "sets")
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("y")), "b"))
    return work.store(both.select("a", "b", "x", "y").mapInArrow(count, "a bigint, b bigint"), "links")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that a chain of similar pairs connects.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are ignored. Two documents
    are similar when their distinct n-grams of ``size`` lower-cased words overlap in at least
    ``percent`` per cent of their union. Returns (doc_id, n_shingles, component_id), one row per
    input row; component_id is the smallest doc_id of the group. Null, empty and blank texts have
    no n-grams and stay alone. Rows that repeat a doc_id count as one document and pool their
    links; rows with a null doc_id get a null group unless an equal text has an id.
    """
    work = Scratch(docs.sparkSession)
    ranks = work.spark.sparkContext.broadcast(_column_frequencies(docs, size))
    profiles = work.store(_profiles(docs, size, percent, ranks), "profiles")

    one = profiles.where("n > 0").groupBy("n", "high", "low").agg(F.min("doc_id").alias("node"))
    heads = (profiles.where("size(lead) > 0").join(one.select(F.col("node").alias("doc_id"), "n", "high", "low"),
                                                   ["doc_id", "n", "high", "low"], "left_semi"))
    cells = heads.select(F.posexplode("lead").alias("place", "column"), "doc_id", F.col("n").cast("int").alias("n"),
                         "weight")
    busy = cells.groupBy("column").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    cells = work.store(cells.join(busy, "column"), "shared-columns")
    central = cells.groupBy("column").agg(F.max(F.struct("weight", F.negate("doc_id").alias("id"), "n", "place")).alias("x"))
    cells = cells.drop("weight").join(central.select("column", (-F.col("x.id")).alias("central"), F.col("x.n").alias("central_n"),
                                                     F.col("x.place").alias("central_place")), "column")

    def room(n1: str, p1: str, n2: str, p2: str):
        """Whether the overlap these sizes need fits behind a first common column at these places."""
        need = F.ceil((F.col(n1) + F.col(n2)) * percent / F.lit(100 + percent) - F.lit(1e-9))
        return F.least(F.col(n1) - F.col(p1), F.col(n2) - F.col(p2)) >= need

    spokes = (cells.where("doc_id <> central").where(room("n", "place", "central_n", "central_place"))
              .select(F.least("doc_id", "central").alias("a"), F.greatest("doc_id", "central").alias("b")).distinct())
    spokes = work.store(possible_pairs(spokes, profiles, percent), "pairs")
    links = _links(work, docs, spokes, size, percent)

    groups = components(links, work)
    own = F.coalesce("component", "doc_id")
    placed = cells.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("own", own).drop("component")
    placed = placed.join(groups.select(F.col("node").alias("central"), "component"), "central", "left").withColumn(
        "main", F.coalesce("component", "central")).drop("component")
    outside = placed.where("own <> main").select("column", F.col("doc_id").alias("a"), F.col("n").alias("n1"),
                                                 F.col("place").alias("p1"), F.col("own").alias("own1"))
    others = placed.select("column", F.col("doc_id").alias("b"), F.col("n").alias("n2"),
                           F.col("place").alias("p2"), F.col("own").alias("own2"))
    rest = (outside.join(others, (outside["column"] == others["column"]) & (F.col("own1") != F.col("own2"))
                         & room("n1", "p1", "n2", "p2"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(spokes, ["a", "b"], "left_anti"))
    rest = work.store(possible_pairs(rest, profiles, percent), "pairs")
    groups = components(links.union(_links(work, docs, rest, size, percent)), work)

    named = one.join(groups, "node", "left").select("n", "high", "low", F.coalesce("component", "node").alias("component"))
    return work.finish(profiles.join(named, ["n", "high", "low"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")), "groups")
