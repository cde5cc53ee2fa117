"""Intermediate tables that an operator writes, reads again and removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.session import fresh_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables in the shared work folder that live as long as one operator runs.

    With ``free_shuffles``, what a table's rows were shuffled through leaves the disks once the table is written.
    """

    def __init__(self, spark: SparkSession, free_shuffles: bool = False):
        self.spark = spark
        self.free_shuffles = free_shuffles
        self.paths: list[str] = []

    def _write(self, df: DataFrame, path: str) -> None:
        previous = self.spark.conf.get(_FREE_SHUFFLES, "false")
        self.spark.conf.set(_FREE_SHUFFLES, str(self.free_shuffles or previous == "true").lower())
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, previous)

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """The rows of ``df``, written and read again, so that nothing before them runs twice."""
        path = fresh_dir(self.spark, label)
        self.paths.append(path)
        self._write(df, path)
        return self.spark.read.parquet(path)

    def finish(self, df: DataFrame, label: str) -> DataFrame:
        """Store a result for good, then remove the tables that led to it."""
        path = fresh_dir(self.spark, label)
        self._write(df, path)
        self.clear()
        return self.spark.read.parquet(path)

    def clear(self) -> None:
        """Remove the tables that this object wrote, and only those."""
        jvm, context = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            place = jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(context).delete(place, True)
        self.paths = []
