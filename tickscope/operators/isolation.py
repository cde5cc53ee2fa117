"""Isolation-forest anomaly scores (Liu, Ting and Zhou, ICDM 2008) on Spark.

* Sampling: each row draws, per tree, a hash-based priority; rows below a
  small threshold form a candidate pool and the ``sample`` lowest priorities
  of each tree are kept by a per-tree rank limit. No tree ever sees more than
  its bag, and the choice is the same on every run.
* Growing: ``groupBy("tree").applyInPandas`` grows one tree per bag with
  random axis-parallel splits up to height ``ceil(log2(sample))``.
* Scoring: the grown trees (a few hundred nodes each) are broadcast, and
  ``mapInPandas`` walks every row through all trees with NumPy, one Arrow
  batch at a time.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329
TREES, SAMPLE, SEED = 100, 256, 42
KEY = ["symbol", "event_timestamp"]
_HASH_RANGE = 1 << 30


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n keys."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, height_limit: int) -> dict:
    """One isolation tree as flat arrays: feature, threshold, left, right, size."""
    feat, thr, left, right, size = [], [], [], [], []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(feat)
        feat.append(-1), thr.append(0.0), left.append(-1), right.append(-1), size.append(int(len(idx)))
        if depth >= height_limit or len(idx) <= 1:
            return node
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return node
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feat[node], thr[node] = f, t
        l_node = build(idx[go_left], depth + 1)
        r_node = build(idx[~go_left], depth + 1)
        left[node], right[node] = l_node, r_node
        return node

    build(np.arange(len(x)), 0)
    return {"feature": feat, "threshold": thr, "left": left, "right": right, "size": size}


def path_lengths(x: np.ndarray, tree: dict) -> np.ndarray:
    """Path length of each row of ``x`` in one tree, with the usual leaf adjustment."""
    feat = np.asarray(tree["feature"])
    thr = np.asarray(tree["threshold"])
    left, right = np.asarray(tree["left"]), np.asarray(tree["right"])
    leaf_adj = np.array([average_path(s) for s in tree["size"]])
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        rows = np.flatnonzero(active)
        n = node[rows]
        goes_left = x[rows, feat[n]] < thr[n]
        node[rows] = np.where(goes_left, left[n], right[n])
        depth[rows] += 1.0
        active = feat[node] >= 0
    return depth + leaf_adj[node]


def _clean(frame: pd.DataFrame, inputs: Sequence[str]) -> np.ndarray:
    return np.nan_to_num(frame[list(inputs)].to_numpy(dtype=float), nan=0.0, posinf=0.0, neginf=0.0)


def draw_bags(rows: DataFrame, inputs: Sequence[str], trees: int = TREES, sample: int = SAMPLE,
              seed: int = SEED) -> DataFrame:
    """Per tree, the ``sample`` rows with the lowest hash priority.

    A row joins tree ``t``'s candidate pool when its priority is below a
    fraction sized to hold about four bags, so the explode stays near
    ``4 * sample * trees`` rows whatever the table size.
    """
    total = rows.count()
    frac = min(1.0, 4.0 * sample / max(total, 1))

    def prio(t):
        h = F.xxhash64(F.lit(seed), t, *[F.col(k) for k in KEY])
        return F.pmod(h, F.lit(_HASH_RANGE)).cast("double") / F.lit(float(_HASH_RANGE))

    picks = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: prio(t) < F.lit(frac))
    pool = (rows.select(*KEY, *inputs, F.explode(picks).alias("tree"))
            .withColumn("_prio", prio(F.col("tree"))))
    rank = Window.partitionBy("tree").orderBy("_prio", *KEY)
    return pool.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= sample).drop("_r", "_prio")


def fit_forest(rows: DataFrame, inputs: Sequence[str], trees: int = TREES, sample: int = SAMPLE,
               seed: int = SEED) -> list[dict]:
    """Grow the forest; returns the trees (small: ``trees`` x at most 2 * sample nodes)."""
    height = max(1, math.ceil(math.log2(max(sample, 2))))
    cols = list(inputs)

    def grow(bag: pd.DataFrame) -> pd.DataFrame:
        t = int(bag["tree"].iloc[0])
        rng = np.random.default_rng([seed, t])
        tree = grow_tree(_clean(bag, cols), rng, height)
        return pd.DataFrame({"tree": [t], "nodes": [json.dumps(tree)], "bag": [len(bag)]})

    bags = draw_bags(rows, cols, trees, sample, seed)
    grown = bags.groupBy("tree").applyInPandas(grow, "tree int, nodes string, bag long")
    return [dict(json.loads(r["nodes"]), bag=r["bag"]) for r in grown.orderBy("tree").collect()]


def isolation_scores(rows: DataFrame, inputs: Sequence[str], trees: int = TREES, sample: int = SAMPLE,
                     seed: int = SEED) -> DataFrame:
    """Score every row: ``2 ** (-E(h) / c(sample))``, in (0, 1]; higher is more isolated."""
    forest = fit_forest(rows, inputs, trees, sample, seed)
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(forest)
    norm = average_path(sample) or 1.0
    cols = list(inputs)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grown = shared.value
        for frame in batches:
            x = _clean(frame, cols)
            if grown:
                mean_path = np.mean([path_lengths(x, t) for t in grown], axis=0)
            else:
                mean_path = np.zeros(len(x))
            yield pd.DataFrame({"symbol": frame["symbol"], "event_timestamp": frame["event_timestamp"],
                                "isolation_score": np.power(2.0, -mean_path / norm)})

    return rows.select(*KEY, *cols).mapInPandas(
        score, "symbol string, event_timestamp timestamp, isolation_score double")
