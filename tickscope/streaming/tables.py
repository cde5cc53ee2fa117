"""Small tables that a stream keeps current: each batch merges its part into the table before it.

A keyed aggregate that Spark's streaming state can't hold (a bounded list, intervals that grow together) is kept as a
table in shared storage. Batch n reads version n - 1 and writes version n, so a batch that is run again after a failure
gives the same version again. Everything stays in Spark SQL, and a version is as large as the result, not the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickscope.sources.files import children, exists, remove


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a table, if there is one."""
    done = [int(v) for v in children(spark, path) if v.isdigit() and exists(spark, f"{path}/{v}/_SUCCESS")]
    return spark.read.parquet(f"{path}/{max(done)}") if done else None


def keep_current(stream: DataFrame, path: str, checkpoint: str, partial: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], trigger: dict | None = None):
    """Start a query that keeps ``merge`` over the ``partial`` results of all batches as a table under ``path``.

    ``merge`` takes rows of several partial results and returns one of the same columns; how the stream was split into
    batches must not change it. The two newest versions stay, so readers have time to finish.
    """
    written: list[int] = []

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = partial(batch)
        if number:
            rows = merge(spark.read.parquet(f"{path}/{number - 1}").unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{path}/{number}")
        written.append(number)
        while len(written) > 2:
            remove(spark, f"{path}/{written.pop(0)}")

    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
            .trigger(**(trigger or {"availableNow": True})).start())
