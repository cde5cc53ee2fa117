"""Time-bucketed grouping that keeps one busy key from landing in one task.

Per-symbol window functions (previous row, range frames) would send all of a
symbol's rows to a single task. Feature rows are at most one per slide, so a
(symbol, day) group is bounded by the number of slides in a day whatever the
data volume. These helpers split a key's timeline into such buckets:

* ``previous_row`` finds each row's predecessor inside its bucket, and takes
  the predecessor of a bucket's first row from a small per-bucket summary.
* ``with_halo`` copies rows near a bucket edge into the neighbouring bucket so
  range frames of a bounded horizon can be evaluated bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickscope.session import work_root

DAY_US = 86_400_000_000


def interval_us(spec: str) -> int:
    """Length of an interval such as '30 seconds' or '15 minutes' in microseconds."""
    units = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
             "minute": 60_000_000, "hour": 3_600_000_000, "day": DAY_US, "week": 7 * DAY_US}
    parts = spec.strip().lower().split()
    if len(parts) % 2:
        raise ValueError(f"cannot read interval {spec!r}")
    total = 0
    for amount, unit in zip(parts[::2], parts[1::2]):
        unit = unit.rstrip("s")
        if unit not in units:
            raise ValueError(f"unknown interval unit in {spec!r}")
        total += int(float(amount) * units[unit])
    return total


def time_us(col: str | Column) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def previous_row(df: DataFrame, key: str, order: str, values: Sequence[str],
                 prefix: str = "prev_", bucket_us: int = DAY_US) -> DataFrame:
    """Add ``prefix + v`` for each value: the value on the key's preceding row.

    The preceding row is the one with the greatest ``order`` below this row's,
    however far back. ``order`` values are assumed unique within a key.
    """
    b = F.floor(time_us(order) / F.lit(bucket_us))
    within = Window.partitionBy(key, "_bucket").orderBy(order)
    newest = Window.partitionBy(key, "_bucket").orderBy(F.col(order).desc())
    data = df.withColumn("_bucket", b)
    for v in values:
        data = data.withColumn("_in_" + v, F.lag(v).over(within))
    data = (data.withColumn("_first", F.row_number().over(within) == 1)
            .withColumn("_last", F.row_number().over(newest) == 1))
    # Both the rows and their bucket summary come from this frame; checkpointing
    # it (in the shared work folder) computes the input once, not per branch.
    work_root(df.sparkSession)
    data = data.checkpoint(eager=True)

    # Each bucket's last row is small data (one row per key and day); its lag
    # over the key gives the predecessor of the next non-empty bucket's first row.
    summary = data.filter("_last").select(key, "_bucket", F.struct(*values).alias("_tail"))
    by_key = Window.partitionBy(key).orderBy("_bucket")
    carried = summary.select(key, "_bucket", F.lag("_tail").over(by_key).alias("_carry"))

    joined = data.join(carried, [key, "_bucket"], "left")
    out = joined
    for v in values:
        out = out.withColumn(prefix + v,
                             F.when(F.col("_first"), F.col("_carry")[v]).otherwise(F.col("_in_" + v)))
    drop = ["_bucket", "_first", "_last", "_carry"] + ["_in_" + v for v in values]
    return out.drop(*drop)


def with_halo(df: DataFrame, order: str, horizon_us: int,
              bucket_us: int = DAY_US) -> DataFrame:
    """Give each row a ``_bucket`` to evaluate in and a ``_home`` flag.

    A row lives in its own bucket and is also copied into the previous and next
    bucket when it lies within ``horizon_us`` of that edge, so every frame of at
    most ``horizon_us`` either side is complete inside the row's home bucket.
    Keep only ``_home`` rows after evaluating the frames.
    """
    if horizon_us >= bucket_us:
        bucket_us = horizon_us * 4
    t = time_us(order)
    home = F.floor(t / F.lit(bucket_us))
    start = home * F.lit(bucket_us)
    targets = F.array_compact(F.array(
        home,
        F.when(t - F.lit(horizon_us) < start, home - 1),
        F.when(t + F.lit(horizon_us) >= start + F.lit(bucket_us), home + 1),
    ))
    return (df.withColumn("_own", home)
            .withColumn("_bucket", F.explode(targets))
            .withColumn("_home", F.col("_bucket") == F.col("_own"))
            .drop("_own"))
