"""Streams that stop and start again, and the Kafka record mapping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import EPOCH, at, records, tick_json
from tickscope.operators import features as feat, ingest, market
from tickscope.schemas import TICK_RECORD
from tickscope.sources.topics import kafka_records, tail_stream, write_topic_stream


def test_tail_reads_what_arrived_while_it_was_stopped(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / x) for x in ("src", "out", "ck"))

    def deliver(symbol):
        records(spark, [tick_json(symbol, 0, 1.0)]).write.mode("append").parquet(source)

    def run():
        stream = tail_stream(spark, source, TICK_RECORD, checkpoint=checkpoint)
        write_topic_stream(stream, out, checkpoint, trigger={"availableNow": True}).awaitTermination()
        return spark.read.text(out).count()

    deliver("OLD")
    assert run() == 0
    deliver("MISSED")
    assert run() == 1
    with pytest.raises(RuntimeError, match="another checkpoint"):
        write_topic_stream(tail_stream(spark, source, TICK_RECORD), out, checkpoint + "2")


def test_kafka_messages_become_ticks(spark):
    rows = [("t", k % 2, k, at(k), bytearray(tick_json("A", 10 * k, float(k)).encode())) for k in range(4)]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")
    found = kafka_records(messages)
    ids = [r.record_id for r in found.orderBy("broker_time").collect()]
    assert ids == sorted(set(ids)) and EPOCH < at(1)
    window = feat.window_features(ingest.market_ticks(found)).where(F.col("window_start") == F.lit(at(0))).first()
    assert (window.price, window.tick_count) == (3.0, 4)


def test_latest_values_hash_their_groups(spark):
    ticks = ingest.market_ticks(records(spark, [tick_json("A", 0, 1.0), tick_json("A", 0, 2.0)]))
    for df in (feat.window_features(ticks), market.latest_snapshot(ticks), market.symbol_detail(ticks), market.ohlc_candles(ticks)):
        assert "SortAggregate" not in df._jdf.queryExecution().executedPlan().toString()
    assert market.latest_snapshot(ticks).first().price == 2.0
