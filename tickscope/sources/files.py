"""Folders of any file system that Spark reads, looked at from the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, fs = _place(spark, path)
    return fs.exists(place)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder in ascending order; none for a folder that isn't there."""
    place, fs = _place(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(place)) if fs.exists(place) else []


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder. For callers that wrote it themselves in this run."""
    place, fs = _place(spark, path)
    fs.delete(place, True)
