"""Exact order statistics and ranking metrics computed without a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tickscope.functions.ordering import with_position


def exact_quantiles(df: DataFrame, group: str, value: str,
                    probs: Sequence[tuple[str, float]]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group.

    The quantile at ``p`` sits at position ``p * (n - 1)`` (from 0) of the
    group's sorted values, between the order statistics at its floor and
    ceiling. Values are numbered by one distributed sort; only the handful of
    wanted order statistics per group are looked up, so no group is ever
    gathered into one task. Returns ``group, run_count, <value>_min, ...``.
    """
    rows = df.select(group, value).filter(F.col(value).isNotNull())
    ranked = with_position(rows, [F.col(group).asc_nulls_last(), F.col(value).asc()], "_pos")
    stats = ranked.groupBy(group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("n"),
                                      F.min(value).alias("_min"), F.max(value).alias("_max"))
    wanted = []
    for name, p in probs:
        idx = F.lit(float(p)) * (F.col("n") - F.lit(1))
        lo = F.floor(idx)
        wanted.append(F.struct(F.lit(name).alias("q"), (F.col("_first") + lo).alias("lo"),
                               (F.col("_first") + F.ceil(idx)).alias("hi"), (idx - lo).alias("frac")))
    targets = stats.select(group, F.explode(F.array(*wanted)).alias("t")).select(group, "t.*")
    ends = targets.select(group, "q", "frac", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("lo").alias("_pos")),
        F.struct(F.lit("hi").alias("end"), F.col("hi").alias("_pos")))).alias("e")).select(
        group, "q", "frac", "e.end", "e._pos")
    picked = ends.join(ranked.select("_pos", F.col(value).alias("_v")), ["_pos"], "inner")
    per_q = (picked.groupBy(group, "q")
             .agg(F.first("frac").alias("frac"),
                  F.max(F.when(F.col("end") == "lo", F.col("_v"))).alias("_lo"),
                  F.max(F.when(F.col("end") == "hi", F.col("_v"))).alias("_hi"))
             .withColumn("_qv", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("frac")))
    wide = per_q.groupBy(group).agg(*[F.max(F.when(F.col("q") == name, F.col("_qv"))).alias(name)
                                      for name, _ in probs])
    return stats.join(wide, [group], "left").select(
        group, F.col("n").alias("run_count"), "_min", *[n for n, _ in probs], "_max")


def rank_sum_auc(df: DataFrame, score: str, label: str) -> DataFrame:
    """Exact ROC AUC as the Mann-Whitney statistic, ties counting one half.

    Scores are grouped (one row per distinct score with its positive and
    negative counts, a partial aggregate), numbered in score order with a
    distributed running count, and each group contributes its positives times
    the negatives strictly below it plus half the negatives it ties with.
    Returns one row: ``auc, positives, negatives``; auc is null when either
    class is empty.
    """
    lab = F.col(label)
    per_score = (df.groupBy(F.col(score).alias("_s"))
                 .agg(F.sum(F.when(lab == 1, 1).otherwise(0)).cast("bigint").alias("_pos_n"),
                      F.sum(F.when(lab == 1, 0).otherwise(1)).cast("bigint").alias("_neg_n")))
    ordered = with_position(per_score, [F.col("_s").asc_nulls_first()], "_rank")
    # Negatives strictly below each score: a running sum over the score order,
    # computed from per-partition totals so no single task sees every score.
    part = F.spark_partition_id()
    tagged = ordered.withColumn("_part", part)
    local = Window.partitionBy("_part").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_neg_before_local", F.coalesce(F.sum("_neg_n").over(local), F.lit(0)))
    totals = tagged.groupBy("_part").agg(F.sum("_neg_n").alias("_part_neg"))
    prior = totals.select("_part", F.coalesce(F.sum("_part_neg").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_neg_prior"))
    joined = tagged.join(prior, ["_part"], "left")
    below = F.col("_neg_prior") + F.col("_neg_before_local")
    contrib = F.col("_pos_n").cast("double") * (below.cast("double") + F.col("_neg_n").cast("double") / 2.0)
    agg = joined.agg(F.sum(contrib).alias("_u"), F.sum("_pos_n").alias("positives"),
                     F.sum("_neg_n").alias("negatives"))
    pos, neg = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    auc = F.when((pos > 0) & (neg > 0), F.col("_u") / (pos.cast("double") * neg.cast("double")))
    return agg.select(auc.alias("auc"), pos.cast("bigint").alias("positives"),
                      neg.cast("bigint").alias("negatives"))
