"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickscope.llm.scratch import Scratch


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Re-hang each node's neighbours on the smallest node of its neighbourhood.

    The small star looks at neighbours below the node, the large star moves
    those above it. Minimums are partial aggregates and the links of a busy
    node stay spread over the join, so no neighbourhood meets in one task.
    """
    if small:
        pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        pairs = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = pairs.join(lowest, "u")
    if small:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(lowest.select("u", "m"))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, work: Scratch | None = None) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Every round is stored with ``work``, whose owner removes it.
    """
    work = work or Scratch(links.sparkSession)
    links = work.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    print_of = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = None
    while (now := tuple(links.agg(*print_of).first())) != before:
        before = now
        if not now[0]:
            break
        links = work.store(_star(_star(links, small=False), small=True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
