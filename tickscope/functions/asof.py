"""As-of lookups: the latest row before a point in time, however old.

A join on ``time < t`` would pair every question with all of a key's earlier rows. Here both go into one
window per key and time bucket, so a busy key spreads over its buckets, and a bucket's first questions are
answered from the last row of the buckets before it (one small row per key and bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tickscope.functions.timegroups import interval_us, time_us
from tickscope.session import work_root


def latest_before(asked: DataFrame, rows: DataFrame, key: str, at: str, time: str, values: Sequence[str],
                  tiebreak: str = "record_id", bucket: str = "1 hour") -> DataFrame:
    """For every distinct (``key``, ``at``) asked, the key's latest row with ``time`` strictly before ``at``.

    Returns (key, at, found): ``found`` is a struct of ``time`` and ``values``, null without such a row. Ties on
    ``time`` go to the higher ``tiebreak``. Rows and questions with a null key or time are left out.
    """
    found = F.struct(F.col(time), *values)
    events = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), time_us(time).alias("_t"), F.lit(1).alias("_is_row"), F.col(tiebreak).alias("_tie"),
        found.alias("_row"))
    questions = asked.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), time_us(at).alias("_t"), F.lit(0).alias("_is_row")).distinct()
    both = events.unionByName(questions, allowMissingColumns=True).withColumn(
        "_bucket", F.floor(F.col("_t") / interval_us(bucket)))
    order = Window.partitionBy("_key", "_bucket").orderBy("_t", "_is_row", "_tie")
    seen = both.withColumns({
        "_seen": F.last("_row", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
        "_last": F.lead("_t").over(order).isNull()})
    # From here on there is one row per question, and one per key and bucket.
    work_root(rows.sparkSession)
    few = seen.where("_last OR _is_row = 0").withColumn("_tail", F.coalesce("_row", "_seen")).drop("_row", "_tie").checkpoint()
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = few.where("_last").select("_key", "_bucket", F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    return few.where("_is_row = 0").join(carried, ["_key", "_bucket"]).select(
        F.col("_key").alias(key), F.timestamp_micros("_t").alias(at), F.coalesce("_seen", "_carry").alias("found"))
