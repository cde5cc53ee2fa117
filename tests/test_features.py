"""Window features, scores, flags and neighbour logic against hand results and brute force."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import at, ticks
from tickscope.operators import features as feat, signals
from tickscope.functions.timegroups import DAY_US


def test_close_ties_go_to_later_record(spark):
    t = ticks(spark, [("A", 10, 1.0, 5.0), ("A", 10, 2.0, 6.0)])
    row = feat.window_features(t).filter(F.col("event_timestamp") == at(60)).first()
    assert row["price"] == 2.0 and row["volume"] == 6.0


def test_rule_signals(spark):
    f = spark.createDataFrame(
        [("A", at(0), at(60), 50000.0, 49800.0, 250.0), ("B", at(0), at(60), 101.0, 100.0, 1.0),
         ("C", at(0), at(60), 102.0, 100.0, 1.0), ("D", at(0), at(60), 80.0, 100.0, 1.0),
         ("E", at(0), at(60), 5.0, 0.0, 0.0), ("F", at(0), at(60), 105.0, 100.0, 1.0),
         ("G", at(0), at(60), 94.0, 100.0, 1.0), ("H", at(0), at(60), 94.0, 100.0, -1.0)],
        "symbol string, window_start timestamp, event_timestamp timestamp, price double, price_mean double, "
        "price_stddev double")
    m = {r["symbol"]: r for r in signals.momentum_signal(f).collect()}
    assert math.isclose(m["A"]["momentum"], 0.401606, rel_tol=1e-5) and m["A"]["signal"] == "NEUTRAL"
    assert m["A"]["confidence"] == 55 and m["B"]["signal"] == "NEUTRAL"
    assert (m["C"]["signal"], m["C"]["confidence"]) == ("UP", 79) and (m["D"]["signal"], m["D"]["confidence"]) == ("DOWN", 95)
    assert m["E"]["momentum"] is None and m["E"]["signal"] is None and m["E"]["confidence"] is None
    s = {r["symbol"]: r for r in signals.severity_band(f).collect()}
    assert math.isclose(s["A"]["z"], 0.8) and s["A"]["band"] == "NORMAL"
    assert s["F"]["band"] == "WARNING" and s["G"]["band"] == "CRITICAL" and s["H"]["z"] == 0.0


def _random_features(spark, seed=7, n=300):
    rng = random.Random(seed)
    rows, t = [], 0
    for i in range(n):
        t += rng.choice([30, 30, 60, 90, 3600, 40000])
        sym = rng.choice(["A", "B"])
        rows.append((sym, t, rng.uniform(50, 150), rng.choice([None, 0.0, rng.uniform(1, 100)])))
    return feat.window_features(ticks(spark, rows))


def test_previous_window_matches_lag_across_days(spark):
    f = _random_features(spark)
    got = feat.with_previous_window(f).select("symbol", "event_timestamp", "prev_price", "prev_volume").toPandas()
    pdf = f.select("symbol", "event_timestamp", "price", "volume").toPandas().sort_values(["symbol", "event_timestamp"])
    pdf["want_price"] = pdf.groupby("symbol")["price"].shift(1)
    pdf["want_volume"] = pdf.groupby("symbol")["volume"].shift(1)
    merged = pdf.merge(got, on=["symbol", "event_timestamp"])
    assert len(merged) == len(pdf)
    assert (merged["want_price"].fillna(-1) == merged["prev_price"].fillna(-1)).all()
    assert (merged["want_volume"].fillna(-1) == merged["prev_volume"].fillna(-1)).all()
    span_days = (pdf["event_timestamp"].max() - pdf["event_timestamp"].min()).total_seconds() * 1e6 / DAY_US
    assert span_days > 2


def test_pump_and_dump_matches_brute_force(spark):
    rng = random.Random(3)
    rows, t = [], 86400 - 1200
    for i in range(160):
        t += 30
        base = 100 + (40 if 20 < i % 50 < 26 else 0) + rng.uniform(-3, 3)
        rows.append(("A", t, base))
    f = feat.window_features(ticks(spark, rows))
    got = {(r["symbol"], r["event_timestamp"]): r for r in feat.pump_and_dump(f).collect()}
    pdf = f.select("symbol", "event_timestamp", "price").toPandas()
    h = pd.Timedelta(minutes=15)
    want = set()
    for _, r in pdf.iterrows():
        same = pdf[pdf.symbol == r.symbol]
        before = same[(same.event_timestamp >= r.event_timestamp - h) & (same.event_timestamp < r.event_timestamp)]
        after = same[(same.event_timestamp > r.event_timestamp) & (same.event_timestamp <= r.event_timestamp + h)]
        around = same[(same.event_timestamp >= r.event_timestamp - h) & (same.event_timestamp <= r.event_timestamp + h)]
        if before.empty or after.empty or around.price.max() > r.price:
            continue
        if r.price > before.price.min() * 1.1 and after.price.min() < r.price * 0.9:
            want.add((r.symbol, r.event_timestamp.to_pydatetime()))
    assert want and set(got) == want


def test_pump_and_dump_of_zero_and_negative_prices(spark):
    def peaks(*prices):
        rows = feat.window_features(ticks(spark, [("A", 60 * k, p) for k, p in enumerate(prices)]), slide="1 minute")
        return [tuple(r)[2:] for r in feat.pump_and_dump(rows).collect()]

    assert peaks(-10.0, -5.0, -10.0) == [(-5.0, -10.0, -10.0, 50.0, 100.0)]
    assert peaks(-10.0, -9.5, -10.0) == []
    assert peaks(0.0, 5.0, 1.0) == [(5.0, 0.0, 1.0, None, 80.0)]
    assert peaks(-2.0, 0.0, -1.0) == [(0.0, -2.0, -1.0, 100.0, None)]


def test_moving_averages_match_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["A", "B"]), rng.randrange(0, 3000), rng.uniform(1, 2)) for _ in range(200)]
    t = ticks(spark, rows)
    got = feat.moving_averages(t).toPandas()
    src = t.select("symbol", "event_timestamp", "price").toPandas()
    for _, r in got.sample(40, random_state=1).iterrows():
        same = src[src.symbol == r.symbol]
        for name, minutes in (("ma_1min", 1), ("ma_5min", 5), ("ma_15min", 15)):
            win = same[(same.event_timestamp >= r.event_timestamp - pd.Timedelta(minutes=minutes))
                       & (same.event_timestamp < r.event_timestamp)]
            assert math.isclose(r[name], win.price.mean(), rel_tol=1e-9)
        win = same[(same.event_timestamp >= r.event_timestamp - pd.Timedelta(minutes=1))
                   & (same.event_timestamp < r.event_timestamp)]
        if len(win) > 1:
            assert math.isclose(r["volatility_1min"], win.price.std(), rel_tol=1e-9)
        else:
            assert pd.isna(r["volatility_1min"])


def test_forward_labels_need_exact_next_window(spark):
    t = ticks(spark, [("A", 0, 1.0), ("A", 60, 2.0), ("A", 200, 1.5)])
    rows = {r["event_timestamp"]: r for r in feat.forward_labels(feat.window_features(t)).collect()}
    assert rows[at(60)]["next_price"] == 2.0 and rows[at(60)]["label"] == 1
    assert at(240) not in rows


def test_volume_and_price_spikes(spark):
    t = ticks(spark, [("A", 0, 10.0, 100.0), ("A", 100, 12.0, 301.0), ("A", 200, 12.0, 0.0), ("A", 300, 12.5, 5.0)])
    f = feat.window_features(t, size="1 minute", slide="1 minute")
    vol = {r["event_timestamp"]: r for r in feat.volume_change(f.drop("volume_change_pct")).collect()}
    assert vol[at(60)]["volume_change_pct"] is None
    assert math.isclose(vol[at(120)]["volume_change_pct"], 201.0)
    assert vol[at(240)]["prev_volume"] == 301.0 and vol[at(360)]["volume_change_pct"] is None
    spikes = {r["event_timestamp"]: r for r in feat.volume_spikes(feat.flag_anomalies(feat.price_zscore(f))).collect()}
    assert spikes[at(120)]["is_volume_anomaly"] and spikes[at(120)]["is_anomaly"]
    assert not spikes[at(60)]["is_volume_anomaly"]
    price = {r["event_timestamp"]: r for r in feat.price_spikes(f).collect()}
    assert price[at(120)]["is_price_spike"] and not price[at(360)]["is_price_spike"]


def test_deviation_covers_the_shortest_horizon(spark):
    t = ticks(spark, [("A", 10, 1.0), ("A", 130, 3.0)])
    rows = feat.moving_averages(t, horizons={"ma_5min": "5 minutes"}).orderBy("event_timestamp").collect()
    assert rows[0]["volatility_5min"] is None
    assert abs(rows[-1]["volatility_5min"] - 2 ** 0.5) < 1e-9 and rows[-1]["ma_5min"] == 2.0
