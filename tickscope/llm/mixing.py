"""Mixing sources to target weights, to the word.

Each source gets a budget of words. Whole passes over the source fill most of it;
what remains is a subset-sum problem over the source's documents. Documents of one
length are interchangeable, so the problem is solved on the counts of each length:
an even share of every length, then the longest lengths that still fit, then a
bounded knapsack over the last few thousand words. The documents of each length are
then picked in the order of a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tickscope.functions.ordering import with_position
from tickscope.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
SLOTS = 1024


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take so that the sum comes closest to ``budget``."""
    top = 2 * budget + 1
    reached = np.full(top, -1, np.int64)      # the last item that completed each sum
    reached[0] = len(lengths) * 64
    items = []
    for k, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        size, left = 1, min(count, (top - 1) // length if length else 0)
        while left > 0 and reached[budget] < 0:
            pack = min(size, left)
            step = pack * length
            new = np.flatnonzero((reached[:top - step] >= 0) & (reached[step:] < 0)) + step
            reached[new] = len(items)
            items.append((k, pack, step))
            left, size = left - pack, size * 2
        if reached[budget] >= 0:
            break
    sums = np.flatnonzero(reached >= 0)
    total = int(sums[np.argmin(np.abs(sums - budget))])
    taken = np.zeros(len(lengths), np.int64)
    while total:
        k, pack, step = items[reached[total]]
        taken[k] += pack
        total -= step
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, window: int = 4096) -> np.ndarray:
    """How many documents of each length to take, at most ``counts``, for a sum close to ``budget``."""
    total = int((lengths * counts).sum())
    if budget <= 0 or total <= budget:
        return counts * (budget > 0)
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    for k in np.argsort(-lengths):
        if left <= window:
            break
        more = min(int(counts[k] - taken[k]), (left - window // 2) // int(lengths[k]))
        if more > 0:
            taken[k] += more
            left -= more * int(lengths[k])
    while left > window:     # only texts longer than the rest of the budget are left, or hardly any
        fits = np.flatnonzero((counts > taken) & (lengths <= left))
        if not len(fits):
            break
        k = fits[np.argmax(lengths[fits])]
        taken[k] += 1
        left -= int(lengths[k])
    near = (counts > taken) & (lengths <= 2 * left)
    if left > 0 and near.any():
        if left <= window:
            taken[near] += _knapsack(lengths[near], (counts - taken)[near], left)
        else:
            k = np.flatnonzero(near)[np.argmin(np.abs(lengths[near] - left))]
            taken[k] += 1
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, number, source_size, target): what each source should give, in words.

    Sources in the order of their code points, null last, take the ``weights`` in turn and split ``share`` of all
    words. A target stops at ``most`` times the source's size and the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_position(totals, [F.col("source").asc_nulls_last()], "number")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", turn)
    limit = most * F.col("source_size")
    rate, total = 0.0, float(sources.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:    # the rate only rises, and each turn but the last stops another source
        full = F.col("weight") * rate >= limit
        given, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (given or 0.0)) / weight if weight else rate
        if new <= rate:
            break
        rate = new
    return sources.withColumn("target", F.least(F.col("weight") * rate, limit.cast("double"))).drop("weight")


def _fit_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """One source's lengths and counts -> documents to take of each length."""
    rows = rows.sort_values("size")
    taken = fit_budget(rows["size"].to_numpy(), rows["rows"].to_numpy(), int(rows["budget"].iloc[0]))
    return pd.DataFrame({"number": rows["number"], "size": rows["size"], "taken": taken})


def _draw_limits(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """(number, size, limit): the draw of the last document to take, where some but not all of a length are taken.

    Draws fall into slots, so a length that very many documents share is counted slot by slot and only the slot
    that holds the limit is put in order.
    """
    key = ["number", "size"]
    slot = (F.shiftright("draw", 64 - int(np.log2(SLOTS)))).alias("slot")
    counts = rows.groupBy(*key, slot).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*key).orderBy("slot"))
    last = (counts.withColumn("upto", upto).join(quotas.where("taken > 0"), key)
            .where("upto >= taken AND upto - n < taken")
            .select(*key, "slot", (F.col("taken") - F.col("upto") + F.col("n")).alias("place")))
    order = F.row_number().over(Window.partitionBy(*key).orderBy("draw"))
    return (rows.select(*key, "draw", slot).join(last, [*key, "slot"]).withColumn("at", order)
            .where("at = place").select(*key, F.col("draw").alias("limit")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, most: int = 3,
                seed: int = 17, keep_text: bool = False) -> DataFrame:
    """``docs`` with size, source_size, target and times: how often the mix takes each document (0 to ``most``).

    Sizes are words; a null text has none and is never taken. A source's target is its share of the mix in words.
    The same input gives the same mix. ``docs`` needs doc_id, text and source; its columns stay (``text`` only with
    ``keep_text``), except those with the names above. Rows that repeat both doc_id and text are taken together.
    """
    work = Scratch(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("doc_id", "text", "source", "size", "source_size", "target", "times")]
    order = [c for c in docs.columns if c in others or c in ("doc_id", "source") or (c == "text" and keep_text)]
    # The other columns travel in one, so that none of their names can clash with those used here.
    docs = docs.select("doc_id", "text", "source", F.struct(F.lit(0).alias("_"), *[docs[c] for c in others]).alias("others"))
    sized = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
        "draw": F.xxhash64(F.lit(seed), "doc_id", "text")})
    small = work.store(sized.select("doc_id", "source", "size", "draw"), "sizes")
    sources = source_targets(small, weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("bigint"))
    own = sources.withColumnRenamed("source", "_source")
    numbered = small.join(own, small["source"].eqNullSafe(own["_source"])).drop("_source")
    rows = numbered.where("size > 0").select("number", "size", "draw")
    budgets = sources.select("number", F.round(F.col("target") - F.col("whole") * F.col("source_size"))
                             .cast("bigint").alias("budget")).where("budget > 0")
    quotas = (rows.groupBy("number", "size").agg(F.count(F.lit(1)).alias("rows")).join(budgets, "number")
              .groupBy("number").applyInPandas(_fit_sources, "number bigint, size bigint, taken bigint"))
    limits = work.finish(_draw_limits(rows, work.store(quotas, "quotas")), "limits")
    mixed = sized if keep_text else sized.drop("text")
    numbered = mixed.join(own, mixed["source"].eqNullSafe(own["_source"])).drop("_source")
    taken = F.coalesce((F.col("draw") <= F.col("limit")).cast("bigint"), F.lit(0))
    times = F.when(F.col("size") > 0, F.col("whole") + taken).otherwise(0).alias("times")
    return numbered.join(limits, ["number", "size"], "left").select(
        *[F.col("others")[c].alias(c) if c in others else c for c in order], "size", "source_size", "target", times)
