"""Hard negatives for contrastive training, found by filtering on segment summaries.

Each vector is stored with the mean and deviation of its segments. Over a segment of n components, the inner
product of two vectors lies within n * (product of means +- product of deviations), so short summaries bound a
score. Pairs that the bounds over long segments can't settle are looked at again over short ones, and only
those that remain are scored exactly. Anchors and rows meet in cells of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickscope.llm.scratch import Scratch

SEGMENTS = (4, 16)
ROWS_PER_CELL = 8192
ANCHORS_PER_CELL = 2048
CHUNK = 1024
# Sums of whole numbers below this are exact in double precision.
EXACT = 2.0 ** 53


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter lists end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def segment_summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, both times the root of its length: (rows, 2, segments)."""
    edges = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:]) if b > a]
    if not parts:
        return np.zeros((len(vectors), 2, 1))
    return np.stack([[p.mean(1) * np.sqrt(p.shape[1]) for p in parts],
                     [p.std(1) * np.sqrt(p.shape[1]) for p in parts]]).transpose(2, 0, 1)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products, pair by pair, of rows too long for doubles; clipped to 64-bit whole numbers."""
    whole = [sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, b)]
    return np.array([min(max(x, -2 ** 63), 2 ** 63 - 1) for x in whole], np.int64)


class Side:
    """Vectors with their norms and summaries, from the coarsest to the finest."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.levels = [segment_summary(vectors, n) for n in SEGMENTS]

    def __getitem__(self, rows) -> "Side":
        part = object.__new__(Side)
        part.vectors, part.norms, part.levels = self.vectors[rows], self.norms[rows], [x[rows] for x in self.levels]
        return part


def _products(x: np.ndarray, y: np.ndarray, a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of the rows x[a] and y[r]; where most pairs are asked for, all are computed at once."""
    if 16 * len(a) > len(x) * len(y):
        return (x @ y.T)[a, r]
    cuts = range(0, len(a), 1 << 16)
    return np.concatenate([np.einsum("ij,ij->i", x[a[k:k + (1 << 16)]], y[r[k:k + (1 << 16)]]) for k in cuts] or [np.zeros(0)])


def scored_pairs(anchors: Side, rows: Side, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (anchor, row, score) whose score lies from ``low`` to ``high`` of the anchor."""
    a, r = (x.ravel() for x in np.indices((len(low), len(rows.norms))))
    for left, right in zip(anchors.levels, rows.levels):
        middle = _products(left[:, 0], right[:, 0], a, r)
        spread = _products(left[:, 1], right[:, 1], a, r) + 1e-9 * anchors.norms[a] * rows.norms[r] + 1e-9
        far = (middle + spread < low[a]) | (middle - spread > high[a])
        a, r = a[~far], r[~far]
    if not len(a):
        return a, r, np.zeros(0, np.int64)
    if anchors.norms.max() * rows.norms.max() < EXACT:
        score = _products(anchors.vectors, rows.vectors, a, r).astype(np.int64)
    else:
        score = exact_scores(anchors.vectors[a], rows.vectors[r])
    inside = (score >= low[a]) & (score <= high[a])
    return a[inside], r[inside], score[inside]


class Best:
    """The best rows of each group so far: highest score first, ties by id, then by key."""

    def __init__(self, count: int, groups: int):
        self.count = count
        self.group = self.row = self.score = np.zeros(0, np.int64)
        self.least = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group, row, score, ids, keys) -> None:
        """Offer rows; ``ids`` and ``keys`` belong to all rows. ``least`` becomes the score that a full group asks for."""
        group, row, score = (np.concatenate(x) for x in ((self.group, group), (self.row, row), (self.score, score)))
        order = np.lexsort((keys[row], ids[row], ~score, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group, "left")
        kept = rank < self.count
        self.group, self.row, self.score = group[kept], row[order][kept], score[order][kept]
        full = rank[kept] == self.count - 1
        self.least[self.group[full]] = self.score[full]


def _numbers(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy().astype(np.int64) for n in names]


def _find_positives(width: int, count: int):
    """A cell's best rows of each anchor's own label."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        a_keys, a_labels = _numbers(anchors, "key", "label")
        keys, ids, labels = _numbers(rows, "key", "id", "label")
        left, right = Side(_matrix(anchors.column("vector"), width)), Side(_matrix(rows.column("vector"), width))
        best = Best(count, len(a_keys))
        high = np.full(len(a_keys), np.iinfo(np.int64).max)
        for label in np.unique(a_labels):
            mine, same = np.flatnonzero(a_labels == label), np.flatnonzero(labels == label)
            for k in range(0, len(same), CHUNK):
                part = same[k:k + CHUNK]
                a, r, score = scored_pairs(left[mine], right[part], best.least[mine], high[mine])
                a, r = mine[a], part[r]
                other = a_keys[a] != keys[r]
                best.add(a[other], r[other], score[other], ids, keys)
        return pa.table({"anchor": a_keys[best.group], "positive": keys[best.row], "positive_id": ids[best.row],
                         "positive_score": best.score})
    return find


def _find_negatives(width: int, count: int, percent: int):
    """A cell's best rows of other labels for each anchor and positive, at most as near as the positive."""
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        keys, ids, labels = _numbers(rows, "key", "id", "label")
        a_labels, = _numbers(anchors, "label")
        left, right = Side(_matrix(anchors.column("vector"), width)), Side(_matrix(rows.column("vector"), width))
        positives = anchors.column("positives").to_pylist()
        slots = max(map(len, positives), default=0)
        high = np.full((len(positives), slots), np.iinfo(np.int64).min)
        low = np.full((len(positives), slots), np.iinfo(np.int64).max)
        for k, found in enumerate(positives):
            for n, positive in enumerate(found):
                high[k, n], low[k, n] = positive["positive_score"], -(-percent * positive["positive_score"] // 100)
        best = Best(count, low.size)
        for k in range(0, len(keys), CHUNK):
            part = np.arange(k, min(k + CHUNK, len(keys)))
            floor = np.maximum(low, best.least.reshape(low.shape))
            a, r, score = scored_pairs(left, right[part], floor.min(1), high.max(1))
            r = part[r]
            other = a_labels[a] != labels[r]
            a, r, score = a[other], r[other], score[other]
            for n in range(slots):
                fits = (score >= floor[a, n]) & (score <= high[a, n])
                best.add(a[fits] * slots + n, r[fits], score[fits], ids, keys)
        chosen = [divmod(int(g), slots) for g in best.group]
        pairs = [positives[k][n] for k, n in chosen]
        return pa.table({
            "anchor": anchors.column("key").take(pa.array([k for k, _ in chosen], pa.int64())),
            "anchor_id": anchors.column("id").take(pa.array([k for k, _ in chosen], pa.int64())),
            **{c: pa.array([p[c] for p in pairs], pa.int64()) for c in ("positive", "positive_id", "positive_score")},
            "negative": keys[best.row], "negative_id": ids[best.row], "negative_score": best.score})
    return find


def _meet(anchors: DataFrame, rows: DataFrame, cells: tuple[int, int], find, shape: str) -> DataFrame:
    """Run ``find`` on every cell: one group of anchors with one group of rows."""
    def both(group: pa.Table, others: pa.Table) -> pa.Table:
        if len(group) and len(others):
            return find(group, others)
        return pa.schema([(f.name, pa.int64()) for f in empty.fields]).empty_table()

    empty = rows.sparkSession.createDataFrame([], shape).schema
    groups = [F.pmod(F.xxhash64("key"), F.lit(n)) for n in cells]
    across = [F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))) for n in cells]
    left = anchors.withColumn("_a", groups[0]).withColumn("_r", across[1])
    right = rows.withColumn("_r", groups[1]).withColumn("_a", across[0])
    return left.groupBy("_a", "_r").cogroup(right.groupBy("_a", "_r")).applyInArrow(both, shape)


def _first_of(rows: DataFrame, group: list[str], what: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col(f"{what}_score").desc(), f"{what}_id", what)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels behind it.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on its columns. Components are
    multiplied by ``scale`` and rounded down; a score is the inner product of these whole numbers. Rows without a
    label or vector, or with a component that is null or not finite, take no part. A shorter vector counts as if it
    ended in zeros.

    An anchor's positives are its ``positives`` best other rows of the same label. Per positive, the ``negatives``
    best rows of other labels are returned whose score is at most the positive's and at least ``percent`` % of it:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ties by smaller vec_id. Rows that
    repeat an id are rows of their own.
    """
    work = Scratch(vectors.sparkSession)
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    table = work.store(vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~broken).select(
        F.monotonically_increasing_id().alias("key"), F.col("vec_id").cast("bigint").alias("id"),
        F.col("label").cast("bigint").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")), "vectors")
    size = table.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"),
                     F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    cells = max(1, -(-size["anchors"] // ANCHORS_PER_CELL)), max(1, -(-size["rows"] // ROWS_PER_CELL))
    rows, anchors = table.drop("is_anchor"), table.where("is_anchor").drop("is_anchor")

    near = _meet(anchors, rows, cells, _find_positives(size["width"], positives),
                 "anchor bigint, positive bigint, positive_id bigint, positive_score bigint")
    near = _first_of(near, ["anchor"], "positive", positives).groupBy(F.col("anchor").alias("key")).agg(
        F.collect_list(F.struct("positive", "positive_id", "positive_score")).alias("positives"))
    anchors = work.store(anchors.join(near, "key"), "anchors")
    found = _meet(anchors, rows, cells, _find_negatives(size["width"], negatives, percent),
                  "anchor bigint, anchor_id bigint, positive bigint, positive_id bigint, positive_score bigint, "
                  "negative bigint, negative_id bigint, negative_score bigint")
    found = _first_of(found, ["anchor", "positive"], "negative", negatives)
    return work.finish(found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"),
                       "hard-negatives")
