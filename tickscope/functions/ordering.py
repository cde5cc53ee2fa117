"""Ordering helpers: latest-row keys and distributed row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tickscope.session import work_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def recency_key(ts: str = "event_timestamp", tiebreak: str = "record_id") -> Column:
    """Key ordering rows by time, ties broken by the later-arriving record.

    One number, microseconds times 2**63 plus the record's id, so that aggregates on it
    hash their groups; a struct key would make Spark sort every row.
    """
    micros, step = F.unix_micros(ts).cast("decimal(18,0)"), F.lit(str(1 << 63)).cast("decimal(19,0)")
    return micros * step + F.col(tiebreak).cast("decimal(20,0)")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  as_int: bool = False) -> DataFrame:
    """Number the rows of ``df`` 1..N in the given total order, without one task.

    The rows are range-partitioned and sorted on the order columns, each row is
    given its partition-local index, and the sorted frame is checkpointed to the
    shared work folder so the numbering survives recomputation. A second, tiny
    job counts rows per partition (one row per partition reaches the driver),
    and each row's position is its partition's offset plus its local index. No
    partition ever holds more than its range of the data.
    """
    spark = df.sparkSession
    work_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    counts = {r["_part"]: r["n"] for r in
              ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    if offsets:
        base = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                            (part + 1).cast("int"))
    else:
        base = F.lit(0).cast("bigint")
    pos = base + local + F.lit(1)
    out = ranged.withColumn(name, pos.cast("int") if as_int else pos.cast("bigint"))
    return out.drop("_row_id")


def number_within(df: DataFrame, group: str, order: Sequence[Column], name: str,
                  as_int: bool = False) -> DataFrame:
    """Number rows 1..n inside each group by ``order``, without one task per group.

    Rows are numbered globally in (group, order) with ``with_position``; a
    group's numbers are then shifted by its first global position, found with
    a partial aggregate. A group holding most of the rows still spreads over
    every partition of the range-partitioned sort.
    """
    keyed = [F.col(group).asc_nulls_last(), *order]
    ranked = with_position(df, keyed, "_gpos")
    first = ranked.groupBy(F.col(group).alias("_gkey")).agg(F.min("_gpos").alias("_gfirst"))
    out = ranked.join(first, F.col(group).eqNullSafe(F.col("_gkey"))).drop("_gkey")
    num = F.col("_gpos") - F.col("_gfirst") + F.lit(1)
    out = out.withColumn(name, num.cast("int") if as_int else num.cast("bigint"))
    return out.drop("_gpos", "_gfirst")
