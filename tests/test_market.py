"""Market reports on the hand-made snapshot case, plus the ordering helpers."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tests.helpers import records, tick_json
from tickscope.functions.ordering import number_within, with_position
from tickscope.operators import ingest, market


def _case(spark):
    values = [tick_json("A", 0, 10, 100, 4), tick_json("A", 60, 12, None, None), tick_json("B", 0, 0, 50, 1),
              tick_json("B", 60, 5, 300, 4), tick_json("C", 60, 7, 100, -2)]
    return ingest.market_ticks(records(spark, values))


def test_snapshot_and_detail(spark):
    t = _case(spark)
    snap = {r["symbol"]: r for r in market.latest_snapshot(t).collect()}
    assert (snap["A"]["price"], snap["A"]["volume"], snap["A"]["price_change_24h"]) == (12, 100, 4)
    detail = {r["symbol"]: r for r in market.symbol_detail(t).collect()}
    assert detail["A"]["price"] == 12 and detail["A"]["price_change_24h"] is None and detail["A"]["tick_count"] == 2


def test_summary_movers_shares(spark):
    t = _case(spark)
    s = market.market_summary(t).first()
    assert (s["total_volume"], s["avg_change_24h"], s["symbol_count"], s["tick_count"]) == (500, 2, 3, 5)
    m = market.top_movers(market.latest_snapshot(t)).first()
    assert (m["gainer_symbol"], m["gainer_change"], m["loser_symbol"], m["loser_change"]) == ("A", 4, "C", -2)
    shares = {r["symbol"]: r["volume_share"] for r in market.volume_share(market.latest_snapshot(t)).collect()}
    assert [round(shares[k], 9) for k in "ABC"] == [0.2, 0.6, 0.2] and math.isclose(sum(shares.values()), 1.0)


def test_empty_movers_are_null(spark):
    t = _case(spark).filter("false")
    m = market.top_movers(market.latest_snapshot(t)).collect()
    assert len(m) == 1 and all(v is None for v in m[0])
    s = market.market_summary(t).first()
    assert s["total_volume"] == 0 and s["symbol_count"] == 0 and s["tick_count"] == 0


def test_rebase_and_sparklines(spark):
    t = _case(spark)
    rebased = {(r["symbol"], r["price"]): r["norm_price"] for r in market.rebase_prices(t).collect()}
    assert rebased[("A", 10)] == 0 and rebased[("A", 12)] == 20 and rebased[("B", 5)] == 0 and rebased[("C", 7)] == 0
    lines = {r["symbol"]: r for r in market.sparklines(t).collect()}
    assert lines["A"]["volume_trend"] == [100, None] and lines["A"]["price_trend"] == [10, 12]
    few = {r["symbol"]: r for r in market.sparklines(t, n=1).collect()}
    assert few["B"]["price_trend"] == [5]


def test_list_series_ranking_recent(spark):
    t = _case(spark)
    listed = [(r["position"], r["symbol"], r["is_default"]) for r in market.list_symbols(t).orderBy("position").collect()]
    assert listed == [(1, "A", True), (2, "B", True), (3, "C", False)]
    series = market.symbol_series(t)
    assert sorted(r["symbol"] for r in series.collect()) == ["A", "A", "B", "B"]
    ranked = [r["symbol"] for r in market.change_ranking(market.latest_snapshot(t)).orderBy("position").collect()]
    assert ranked == ["C", "A", "B"]
    recent = market.recent_ticks(ingest.parse_ticks(records(spark, [tick_json("A", i, 1.0) for i in range(15)])))
    assert [r["record_id"] for r in recent.orderBy("position").collect()] == list(range(5, 15))


def test_positions_follow_total_order(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(50), rng.choice(["x", "y", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, s string")
    numbered = with_position(df, [F.col("k").asc(), F.col("s").asc_nulls_last()])
    got = [(r["position"], r["k"], r["s"]) for r in numbered.orderBy("position").collect()]
    assert [p for p, _, _ in got] == list(range(1, 501))
    keys = [(k, s is None, s or "") for _, k, s in got]
    assert keys == sorted(keys)


def test_numbering_within_groups(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["big"] * 8 + ["small"]), rng.randrange(1000), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, id int")
    out = number_within(df, "g", [F.col("t").asc(), F.col("id").asc()], "seq").toPandas()
    for g, part in out.groupby("g"):
        part = part.sort_values(["t", "id"])
        assert list(part["seq"]) == list(range(1, len(part) + 1))
