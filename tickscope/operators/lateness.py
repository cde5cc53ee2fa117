"""Which of a tick's windows a zero-or-more-delay watermark had closed on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickscope.functions.timegroups import interval_us, time_us
from tickscope.operators.features import WINDOW_SIZE, WINDOW_SLIDE
from tickscope.session import work_root


def prior_max(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a strictly lower ``order``.

    A distributed prefix maximum: rows are range-partitioned on ``order`` and
    checkpointed, each partition computes its own running maximum, and the
    maxima of all earlier partitions (one small row per partition) are
    carried in. Rows sharing an ``order`` value land in the same partition.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, F.col(order)).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_part").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.max(value).over(local))
    tops = ranged.groupBy("_part").agg(F.max(value).alias("_top"))
    carried = tops.select("_part", F.max("_top").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    joined = with_local.join(F.broadcast(carried), ["_part"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_part", "_local", "_carry")


def late_ticks(ticks: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
               delay: str = "0 seconds") -> DataFrame:
    """Per market tick, in arrival (record_id) order: the watermark it met and its closed windows."""
    size_us, slide_us, delay_us = interval_us(size), interval_us(slide), interval_us(delay)
    n = size_us // slide_us
    t = time_us("event_timestamp")
    rows = ticks.select("record_id", "symbol", "event_timestamp", t.alias("_t"))
    seen = prior_max(rows, "record_id", "_t", "_seen")
    wm = F.col("_seen") - F.lit(delay_us)
    last_end = F.floor(F.col("_t") / F.lit(slide_us)) * F.lit(slide_us) + F.lit(size_us)
    closed = F.when(wm.isNull(), F.lit(0)).otherwise(F.size(F.filter(
        F.sequence(F.lit(0), F.lit(n - 1)), lambda k: last_end - k * F.lit(slide_us) <= wm)))
    return seen.select(
        "record_id", "symbol", "event_timestamp",
        F.timestamp_micros(wm).alias("watermark_at_arrival"),
        closed.cast("int").alias("windows_closed"),
        F.lit(n).cast("int").alias("windows_total"),
        (closed == F.lit(n)).alias("is_dropped"))
