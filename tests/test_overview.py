"""The overview kept by a stream equals the batch overview, however the ticks are split and ordered."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.helpers import at, records, tick_json
from tickscope.operators import ingest, market
from tickscope.sources.files import children
from tickscope.streaming import features as sf, overview
from tickscope.streaming.tables import keep_current, latest_version


def test_stream_overview_equals_batch_for_any_split(spark, tmp_path):
    draw = random.Random(2)
    values = [tick_json(draw.choice("AAAB"), draw.randrange(90), draw.choice([1.0, 2.0, math.nan, 5.0]),
                        draw.choice([None, math.nan, 3.0, 4.0]), draw.choice([None, 0.5])) for _ in range(260)]
    values += [tick_json("C", 5, math.nan, None, None), "junk", tick_json("D", 5, 1.0, timestamp="junk")]
    stored = records(spark, values).withColumn("record_id", (F.col("record_id") * 101) % 263)
    want = market.market_overview(ingest.market_ticks(stored)).collect()
    assert {r["symbol"] for r in want} == {"A", "B", "C"}
    source, table = str(tmp_path / "source"), str(tmp_path / "table")
    for k in range(5):      # a restart for each delivery
        stored.where(F.pmod(F.xxhash64("record_id"), F.lit(5)) == k).write.mode("append").parquet(source)
        keep_current(sf.market_stream(spark, source), table, str(tmp_path / "checkpoint"), overview.overview_part,
                     overview.merge_overviews).awaitTermination()
    state = latest_version(spark, table)
    assert not diff_rows(overview.read_overview(state).collect(), want)
    assert state.agg(F.max(F.size("recent"))).first()[0] == 60 and len(children(spark, table)) >= 5


def test_old_versions_go(spark, tmp_path):
    source = str(tmp_path / "source")
    for k in range(5):
        records(spark, [tick_json("A", k, float(k))]).coalesce(1).write.mode("append").parquet(source)
    stream = ingest.market_ticks(sf.tick_record_stream(spark, source, options={"maxFilesPerTrigger": "1"}))
    keep_current(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint"), overview.overview_part,
                 overview.merge_overviews).awaitTermination()
    assert len(children(spark, str(tmp_path / "table"))) == 2
    assert overview.read_overview(latest_version(spark, str(tmp_path / "table"))).first()["price_trend"] == [0, 1, 2, 3, 4]


def test_late_alerts_join_incidents(spark):
    shape = "symbol string, event_timestamp timestamp, anomaly_score double"
    rows = [("A", 0, 3.0), ("A", 900, math.nan), ("A", 2700, 4.0), ("A", 1800, 9.0), ("A", 0, 5.0), (None, 60, None), ("a", 0, 1.0),
            ("A", 3601, 2.0), ("B", None, 8.0)]
    parts = [overview.incident_part(spark.createDataFrame([(s, None if t is None else at(t), x)], shape)) for s, t, x in rows]
    state = parts[0]
    for part in parts[1:]:
        state = overview.merge_incidents(state.unionByName(part))
    found = {(r["symbol"], r["started_at"], r["ended_at"], r["window_count"], r["max_score"])
             for r in overview.read_incidents(state).collect()}
    assert found == {("A", at(0), at(2700), 4, 9.0), ("A", at(3601), at(3601), 1, 2.0), (None, at(60), at(60), 1, None),
                     ("a", at(0), at(0), 1, 1.0)}


def test_second_backfill_adds_nothing(spark, tmp_path):
    from tickscope.schemas import QUOTE_POLL
    from tickscope.sources.lake import read_lake
    from tickscope.streaming.backfill import backfill_lake
    records(spark, [tick_json("COIN", 10, 1.0), tick_json("COIN", 10, 1.0)]).write.parquet(str(tmp_path / "source"))
    clean = ingest.clean_ticks(sf.tick_record_stream(spark, str(tmp_path / "source")))
    lake = str(tmp_path / "lake")
    sf.start_sink(clean, lake, str(tmp_path / "ck"), partition_by=["symbol"]).awaitTermination()
    stamp = 10      # the update time that the lake holds
    body = '{"coin": {"usd": 5, "last_updated_at": %d}, "new": {"usd": 2.5}, "none": {"usd": null}}'
    polls = spark.createDataFrame([(2, "p", at(50), body % stamp), (1, "p", at(50), body % 99), (1, "p", at(50), body % 99)], QUOTE_POLL)
    added = [(r["poll_id"], r["symbol"], r["price"], r["last_updated"]) for r in backfill_lake(polls, lake).orderBy("symbol").collect()]
    assert added == [(1, "COIN", 5.0, 99), (1, "NEW", 2.5, None)]
    assert backfill_lake(polls, lake).collect() == [] and read_lake(spark, lake).count() == 4
