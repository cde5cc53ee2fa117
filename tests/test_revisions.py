"""Compaction of a streamed layer: same rows, fewer files, and the stream goes on."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.helpers import records, tick_json
from tickscope.operators import ingest
from tickscope.sources.lake import compact_lake, lake_inventory, read_lake
from tickscope.sources.revisions import live_files
from tickscope.streaming import features as sf

SYMBOLS = ["A", "", "a/b=c %2F", "\n", "x*[1]{2}?", "é"]


def arrive(spark, base, first, values):
    """Deliver records and let the stream append them to the clean layer."""
    records(spark, values).withColumn("record_id", F.col("record_id") + first).write.mode("append").parquet(f"{base}/source")
    clean = ingest.clean_ticks(sf.tick_record_stream(spark, f"{base}/source"))
    return sf.run_available(clean, f"{base}/clean", f"{base}/checkpoint", ["symbol"])


def report(found):
    return {r["symbol"]: (r["row_count"], r["files_before"], r["files_after"]) for r in found.collect()}


def test_compaction_keeps_rows_and_the_stream(spark, tmp_path):
    base = str(tmp_path)
    for k in range(3):
        arrive(spark, base, 100 * k, [tick_json(s, k, price, None if k else math.nan) for s in SYMBOLS
                                      for price in (1.5, math.nan)] + [tick_json("A", 0, 1.0)] * 2)
    layer = f"{base}/clean"
    before = read_lake(spark, layer).collect()
    first = report(compact_lake(spark, layer))
    assert set(first) == set(SYMBOLS) and first["A"][0] == 12
    assert all(n[1] > 1 and n[2] == 1 for n in first.values())
    assert not diff_rows(read_lake(spark, layer).select(*before[0].asDict()).collect(), before)

    files = live_files(spark, layer)
    again = report(compact_lake(spark, layer))
    assert all(n == (first[s][0], 1, 1) for s, n in again.items()) and live_files(spark, layer) == files

    arrive(spark, base, 1000, [tick_json("A", 9, 7.0), tick_json("new", 9, 8.0)])
    assert read_lake(spark, layer).count() == len(before) + 2
    later = report(compact_lake(spark, layer))
    assert later["A"] == (13, 2, 1) and later["new"] == (1, 1, 1) and later[""] == (6, 1, 1)
    assert read_lake(spark, layer).count() == len(before) + 2
    assert {r["symbol"]: r["row_count"] for r in lake_inventory(spark, layer).collect()}["A"] == 13


def test_large_partitions_and_an_unfinished_revision(spark, tmp_path):
    base = str(tmp_path)
    for k in range(4):
        arrive(spark, base, 1000 * k, [tick_json("A", n, float(n), note="x" * n) for n in range(200)])
    layer = f"{base}/clean"
    before = read_lake(spark, layer).collect()
    size = lake_inventory(spark, layer).first()
    read_lake(spark, layer).limit(5).write.parquet(f"{layer}-revisions/00000000-stopped/rows")
    done = report(compact_lake(spark, layer, target_bytes=size["bytes"] * 2 // 5))["A"]
    assert done[0] == 800 and 1 < done[2] < done[1]
    assert not diff_rows(read_lake(spark, layer).select(*before[0].asDict()).collect(), before)


def test_no_task_writes_two_pieces_of_a_large_partition(spark, tmp_path):
    layer = f"{tmp_path}/layer"
    spark.range(8000, numPartitions=8).withColumn("symbol", F.lit("A")).write.partitionBy("symbol").parquet(layer)
    size = lake_inventory(spark, layer).first()["bytes"]
    assert report(compact_lake(spark, layer, target_bytes=size // 4 + 1))["A"] == (8000, 8, 4)
