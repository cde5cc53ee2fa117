"""Named queries over the corpus tables: thin functions ``(spark, data_root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickscope.llm.chunks import remove_shared_passages
from tickscope.llm.contamination import find_passages
from tickscope.llm.lm_score import cross_entropy_difference
from tickscope.llm.mixing import mix_sources
from tickscope.llm.ngram_join import similar_groups
from tickscope.llm.packing import pack_documents
from tickscope.llm.page_text import main_text
from tickscope.llm.quality import judge_quality
from tickscope.llm.toxicity import score_toxicity
from tickscope.sources.tables import read_table


def quality_rules(spark: SparkSession, data_root: str) -> DataFrame:
    """Keep or reject every document by basic limits and the learned decision list."""
    judged = judge_quality(read_table(spark, data_root, "documents").select("doc_id", "text"),
                           read_table(spark, data_root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def ngram_jaccard_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets overlap in at least 85 % of their union."""
    return similar_groups(read_table(spark, data_root, "documents").select("doc_id", "text"), size=4, percent=85)


def shared_passage_removal(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document without the passages that an earlier document holds too."""
    return remove_shared_passages(read_table(spark, data_root, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_root: str) -> DataFrame:
    """How many words the training mix takes of each document to meet the target of its source."""
    mixed = mix_sources(read_table(spark, data_root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def packed_sequences(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents as token sequences of at most 2048 ids, by piece."""
    return pack_documents(read_table(spark, data_root, "documents").select("doc_id", "text"))


def target_likeness(spark: SparkSession, data_root: str) -> DataFrame:
    """Cross-entropy difference of every document between high-quality text and all text; low is like high quality."""
    good = read_table(spark, data_root, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, data_root, "documents").select("doc_id", "text"), good)


def toxicity_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Score every document for toxicity, disguised spelling included."""
    return score_toxicity(read_table(spark, data_root, "documents").select("doc_id", "text"),
                          read_table(spark, data_root, "labels"))


def page_main_text(spark: SparkSession, data_root: str) -> DataFrame:
    """The article of every stored web page, as plain text."""
    return main_text(read_table(spark, data_root, "pages"))


def benchmark_contamination(spark: SparkSession, data_root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words stand in one."""
    found = find_passages(read_table(spark, data_root, "documents"), read_table(spark, data_root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
