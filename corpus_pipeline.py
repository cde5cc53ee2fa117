"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_root) and returns what it keeps, with the columns of
``documents``; the last returns packed token pieces. ``run`` writes every stage's result
to the shared work folder and reads it again, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickscope.llm.chunks import remove_shared_passages
from tickscope.llm.mixing import mix_sources
from tickscope.llm.ngram_join import similar_groups
from tickscope.llm.packing import pack_documents
from tickscope.llm.quality import keep_good
from tickscope.session import fresh_dir
from tickscope.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drop the documents that the basic limits or the learned quality rules reject."""
    return keep_good(docs, read_table(spark, data_root, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies.

    Rows without an id all stay. Of rows that repeat the id that is kept, those with another text stay as well.
    """
    groups = similar_groups(docs.select("doc_id", "text"), size=5, percent=80)
    first = groups.where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id IS NULL"))


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Cut passages that an earlier document holds too; n_chars follows the text."""
    return remove_shared_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    mixed = mix_sources(docs, keep_text=True).where("times > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Pack the mix into token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_similar),
    ("shared passages", cut_shared_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = read_table(spark, data_root, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "stage")
        stage(spark, docs, data_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
