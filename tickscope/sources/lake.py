"""The Parquet lake: partitioned append-only layers, read back and inventoried."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickscope.session import work_root
from tickscope.sources.revisions import live_files, plain_path, revise, revisions

_INFER = "spark.sql.sources.partitionColumnTypeInference.enabled"
# Folder names cannot tell an empty text from a null. Texts made of this character
# only, the empty one included, get one more of it in the folder name.
_FILLER = "\u0001"
TARGET_BYTES = 128 << 20


def to_folder_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Make the text columns among ``columns`` fit to name folders; ``from_folder_text`` gives them back exactly."""
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c).rlike(rf"\A{_FILLER}*\z"), F.concat(c, F.lit(_FILLER))).otherwise(F.col(c))
                           for c in texts})


def from_folder_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Undo ``to_folder_text``. Filters on the columns still prune folders."""
    return df.withColumns({c: F.when(F.col(c).rlike(rf"\A{_FILLER}+\z"), F.substr(c, F.lit(2))).otherwise(F.col(c))
                           for c in columns if c in df.columns})


def read_lake(spark: SparkSession, path: str, merge_schema: bool = True,
              schema: T.StructType | None = None, text_folders: Sequence[str] = ("symbol",)) -> DataFrame:
    """Read a partitioned Parquet folder as one table.

    Files with differing columns are merged (missing columns read as null),
    and partition values are kept as written text, so a symbol such as
    ``"007"`` is not turned into a number. A streaming sink's commit log is
    honoured, so only committed files are read. With ``schema`` (partition
    columns included) nothing is inferred and an empty layer reads as empty.
    ``text_folders`` names the text columns that the layer is partitioned by.
    """
    parts = lake_parts(spark, path, merge_schema, schema)
    return from_folder_text(functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), text_folders)


def read_files(spark: SparkSession, path: str, wanted: set[str]) -> list[DataFrame]:
    """The rows of some of the files in force."""
    previous = spark.conf.get(_INFER, "true")
    spark.conf.set(_INFER, "false")
    try:
        chosen = {root: [f for f in files if f in wanted] for root, files in live_files(spark, path).items()}
        return [spark.read.option("mergeSchema", "true").option("basePath", root).parquet(*files)
                for root, files in chosen.items() if files]
    finally:
        spark.conf.set(_INFER, previous)


def lake_parts(spark: SparkSession, path: str, merge_schema: bool = True, schema: T.StructType | None = None) -> list[DataFrame]:
    """The rows in force: those of the layer's own files and those of each revision, with folder texts as they are."""
    previous = spark.conf.get(_INFER, "true")
    spark.conf.set(_INFER, "false")
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", str(merge_schema).lower())
        if not revisions(spark, path):
            return [reader.parquet(path)]
        return [reader.option("basePath", root).parquet(*files) for root, files in live_files(spark, path).items() if files]
    finally:
        spark.conf.set(_INFER, previous)


def stream_lake(spark: SparkSession, path: str, schema: T.StructType, text_folders: Sequence[str] = ("symbol",)) -> DataFrame:
    """A partitioned layer read as a stream of the files that join it."""
    return from_folder_text(spark.readStream.schema(schema).parquet(path), text_folders)


def write_layer(df: DataFrame, path: str, partition_by: list[str], mode: str = "errorifexists") -> None:
    """Write one batch layer, clustered by its partition columns first.

    Each partition folder gets about one file, while rows that are too many for one task
    are split across several by their measured size. The rows are computed once.
    """
    to_folder_text(df, partition_by).hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)


def lake_files(spark: SparkSession, path: str, partition: str = "symbol") -> DataFrame:
    """(partition, file, bytes, row_count, is_revised) of every data file in force, from the file metadata of a scan."""
    parts = [part.groupBy(partition, F.col("_metadata.file_path").alias("file")).agg(
        F.max("_metadata.file_size").alias("bytes"), F.count(F.lit(1)).alias("row_count"))
        for part in lake_parts(spark, path)]
    files = functools.reduce(DataFrame.unionByName, parts)
    return from_folder_text(files.withColumn("is_revised", F.contains("file", F.lit("-revisions/"))), [partition])


def lake_inventory(spark: SparkSession, path: str, partition: str = "symbol") -> DataFrame:
    """Rows, data files and bytes per partition."""
    return lake_files(spark, path, partition).groupBy(partition).agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("bytes").cast("bigint").alias("bytes"))


def _deal(values: Sequence[tuple[int, int]], shared_bytes: int) -> tuple[list[int], int]:
    """The first task of each (pieces, bytes), and the number of tasks.

    Every piece of a large value has a task of its own; values of one piece share tasks of up to ``shared_bytes``.
    """
    first, tasks, shared, room = [], 0, 0, -1
    for pieces, size in values:
        if pieces == 1 and size <= room:
            first.append(shared)
            room -= size
            continue
        first.append(tasks)
        if pieces == 1:
            shared, room = tasks, shared_bytes - size
        tasks += pieces
    return first, tasks


def compact_lake(spark: SparkSession, path: str, partition: str = "symbol", target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of a streamed layer, without changing a row; the stream goes on as before.

    Per value of ``partition``, the files below ``target_bytes`` become as few files of about that size as they fill: one,
    where all are small. Values with nothing new since the last time are left alone. The new files count from the moment
    the revision is complete, so a job that stops halfway changes nothing.

    Returns (partition, row_count, files_before, files_after).
    """
    work_root(spark)
    before = lake_files(spark, path, partition).checkpoint()
    small = before.where(F.col("bytes") < target_bytes).groupBy(partition).agg(
        F.collect_list("file").alias("files"), F.sum("bytes").alias("size"),
        F.ceil(F.sum("bytes") / target_bytes).alias("pieces"), F.bool_and("is_revised").alias("is_done"))
    chosen = small.where(~F.col("is_done") & (F.size("files") > F.col("pieces"))).collect()
    if chosen:
        replaced = {plain_path(file) for r in chosen for file in r["files"]}
        first, tasks = _deal([(r["pieces"], r["size"]) for r in chosen], target_bytes // 4)
        kind = before.schema[partition].dataType.simpleString()
        places = spark.createDataFrame([(r[partition], r["pieces"], k) for r, k in zip(chosen, first)],
                                       f"`{partition}` {kind}, _pieces bigint, _first bigint")
        places = to_folder_text(places, [partition]).withColumnRenamed(partition, "_value")
        rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                                read_files(spark, path, replaced))
        columns = rows.columns
        task = F.col("_first") + F.pmod(F.xxhash64(*columns), F.col("_pieces"))
        dealt = rows.join(places, rows[partition].eqNullSafe(F.col("_value"))).repartitionById(tasks, task.cast("int"))
        revise(dealt.select(*columns), path, [partition], sorted(replaced))
    after = lake_files(spark, path, partition).groupBy(F.col(partition).alias("_value")).agg(F.count(F.lit(1)).alias("files_after"))
    counted = before.groupBy(partition).agg(F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("files_before"))
    return counted.join(after, F.col(partition).eqNullSafe(F.col("_value"))).select(
        partition, "row_count", "files_before", "files_after")
