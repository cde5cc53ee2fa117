"""Filling gaps of the clean lake from stored quote responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tickscope.operators import ingest
from tickscope.session import fresh_dir
from tickscope.sources.lake import read_lake, to_folder_text
from tickscope.sources.revisions import revise

QUOTE_COLUMNS = ["poll_id", "id", "symbol", "price", "market_cap", "volume", "price_change_24h", "last_updated", "event_timestamp"]


def _quote_key() -> list[Column]:
    """What makes two ticks the same quote: symbol and update time, or symbol and event time where both lack the former."""
    undated = F.when(F.col("last_updated").isNull(), F.col("event_timestamp"))
    return [F.col("symbol").alias("_symbol"), F.col("last_updated").alias("_updated"), undated.alias("_time")]


def backfill_lake(polls: DataFrame, lake: str) -> DataFrame:
    """Add the quotes of stored responses that the clean lake lacks, each once; returns them.

    Of a quote that is stored several times, the entry of the lowest poll counts, then the earliest in its response.
    Quotes without a price are left out. The new rows join the lake as a revision, so its stream is not disturbed; their
    ``record_id`` is null, as no record brought them. A second backfill adds nothing.
    """
    spark = polls.sparkSession
    quotes = ingest.quote_entries(polls).where("price IS NOT NULL").withColumn("event_timestamp", F.col("polled_at"))
    first = quotes.groupBy(*_quote_key()).agg(F.min_by(F.struct(*quotes.columns), F.struct("poll_id", "entry")).alias("q"))
    present = read_lake(spark, lake).select(*[c.alias(n) for c, n in zip(_quote_key(), ("s", "u", "t"))]).distinct()
    same = (F.col("_symbol") == F.col("s")) & F.col("_updated").eqNullSafe(F.col("u")) & F.col("_time").eqNullSafe(F.col("t"))
    path = fresh_dir(spark, "missing-quotes")       # settled before the lake changes
    first.join(present, same, "left_anti").select("q.*").write.parquet(path)
    missing = spark.read.parquet(path)
    if not missing.isEmpty():
        rows = ingest.usd_columns(missing.withColumn("processed_timestamp", F.current_timestamp())).drop("poll_id", "entry", "polled_at")
        revise(to_folder_text(rows.repartition("symbol"), ["symbol"]), lake, ["symbol"], [])
    return missing.select(*QUOTE_COLUMNS)
