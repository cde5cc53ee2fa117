"""Replacing files of a layer that a stream goes on writing.

A streaming sink keeps its own log of the files it wrote, and a stream that reads the layer keeps another. Both
stay valid, because nothing in the layer's folder is touched: a revision is a folder beside it (``<layer>-revisions``)
with new files and the list of the files that these stand for. The list is written last, so a revision that stopped
halfway doesn't count. ``tickscope.sources.lake.read_lake`` reads the files that are in force. Replaced files stay
where they are. One job at a time may revise a layer.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tickscope.sources.files import children, exists


def _folder(layer: str) -> str:
    return f"{layer.rstrip('/')}-revisions"


def revisions(spark: SparkSession, layer: str) -> list[str]:
    """Folders of the finished revisions, oldest first."""
    folders = [f"{_folder(layer)}/{name}" for name in children(spark, _folder(layer))]
    return [f for f in folders if exists(spark, f"{f}/replaced/_SUCCESS")]


def plain_path(uri: str) -> str:
    """The path that a file's URI names. Spark writes an absent host as ``file:/x`` or ``file:///x``."""
    return re.sub(r"^([a-zA-Z][\w+.-]*):///(?!/)", r"\1:/", unquote(uri))


def _files(spark: SparkSession, folder: str) -> list[str]:
    """The committed data files below a folder, as paths."""
    return [plain_path(f) for f in spark.read.schema("_ int").parquet(folder).inputFiles()]


def live_files(spark: SparkSession, layer: str) -> dict[str, list[str]]:
    """The files in force by the root folder of their partitions: the layer's own first, then the revisions'."""
    done = revisions(spark, layer)
    replaced = {r["file"] for folder in done for r in spark.read.schema("file string").parquet(f"{folder}/replaced").collect()}
    roots = [layer, *[f"{folder}/rows" for folder in done if exists(spark, f"{folder}/rows")]]
    return {root: [f for f in _files(spark, root) if f not in replaced] for root in roots}


def revise(rows: DataFrame, layer: str, partition_by: list[str], replaced: list[str]) -> None:
    """Add ``rows`` to a layer in place of the files ``replaced``. The columns to partition by must fit folder names."""
    spark = rows.sparkSession
    number = len(children(spark, _folder(layer)))
    folder = f"{_folder(layer)}/{number:08d}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    spark.createDataFrame([(f,) for f in replaced], "file string").coalesce(1).write.parquet(f"{folder}/replaced")
