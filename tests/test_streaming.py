"""Streams against batch results, lateness and restart from checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import diff_rows
from tests.helpers import at, records, tick_json
from tickscope.operators import features as feat, ingest, lateness
from tickscope.schemas import FEATURE_COLUMNS
from tickscope.streaming import features as sf


def _deliver(spark, folder, values, start_id):
    recs = records(spark, values).withColumn("record_id", F.col("record_id") + start_id)
    recs.write.mode("append").parquet(folder)


def test_stream_volume_change_equals_batch(spark, tmp_path):
    values = [tick_json(s, t, p, v) for s, t, p, v in [
        ("A", 0, 10, 100), ("B", 30, 5, 1), ("B", 95, 6, None), ("A", 100, 12, 350), ("A", 400, 13, 0), ("A", 500, 14, 10),
        ("B", 700, 6.5, 4)]]
    folder = str(tmp_path / "src")
    for part in (values[:2], values[2:5], values[5:]):      # a restart for each delivery
        _deliver(spark, folder, part, values.index(part[0]))
        windows = sf.stream_window_features(sf.market_stream(spark, folder))
        sf.start_volume_changes(windows, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out" / "changes"))
    batch_f = feat.window_features(ingest.market_ticks(spark.read.parquet(folder)))
    wm = ingest.market_ticks(spark.read.parquet(folder)).agg(F.max("event_timestamp")).first()[0]
    emitted = batch_f.filter(F.col("event_timestamp") <= F.lit(wm))
    vc = feat.volume_spikes(feat.flag_anomalies(feat.price_zscore(emitted)))
    ps = feat.price_spikes(emitted).select("symbol", "window_start", "price_change_ratio", "is_price_spike")
    want = vc.join(ps, ["symbol", "window_start"]).select(
        "symbol", "window_start", "event_timestamp", "volume_change_pct", "is_volume_anomaly",
        "price_change_ratio", "is_price_spike")
    assert not diff_rows(got.select(*want.columns).collect(), want.collect())


def test_late_ticks_match_arrival_loop(spark):
    times = [0, 70, 10, 40, 200, 100, 95, 300, 210]
    t = ingest.market_ticks(records(spark, [tick_json("A", s, 1.0) for s in times]))
    got = {r["record_id"]: r for r in lateness.late_ticks(t).collect()}
    seen = None
    for rid, s in enumerate(times):
        r = got[rid]
        if seen is None:
            assert r["watermark_at_arrival"] is None and r["windows_closed"] == 0
        else:
            ends = [(s // 30) * 30 + 60, (s // 30) * 30 + 30]
            closed = sum(1 for e in ends if e <= seen)
            assert r["watermark_at_arrival"] == at(seen) and r["windows_closed"] == closed
            assert r["is_dropped"] == (closed == 2)
        seen = s if seen is None else max(seen, s)


def test_stream_features_on_stored_table(spark, sf0001):
    path = os.path.join(sf0001, "tick_records.parquet")
    from tickscope.session import fresh_dir
    base = fresh_dir(spark, "t")
    got = sf.run_available(sf.stream_window_features(sf.market_stream(spark, path)), base + "/o", base + "/c")
    ticks = ingest.market_ticks(spark.read.parquet(path))
    wm = ticks.agg(F.max("event_timestamp")).first()[0]
    want = feat.window_features(ticks).filter(F.col("event_timestamp") <= F.lit(wm))
    assert not diff_rows(got.select(*FEATURE_COLUMNS).collect(), want.collect())


def test_dedupe_forgets_old_hours_only(spark, tmp_path):
    """A stream over many hours with a memory of four: state stays level, near repeats are dropped."""
    from tickscope.streaming.state import FirstArrival
    source, base, kept = str(tmp_path / "source"), str(tmp_path), []
    deliveries = [[(h, 10), (h, 10), (h, 20), (h - 1, 10), (h - 3, 20), (h - 6, 10)] for h in range(7, 16)]
    for k, times in enumerate(deliveries):
        _deliver(spark, source, [tick_json("A", 3600 * h + s, 1.0) for h, s in times], 100 * k)
        clean = ingest.event_time(ingest.parse_ticks(sf.tick_record_stream(spark, source)))
        out = sf.run_available(sf.stream_dedupe(clean, "100 hours", remember_hours=4), f"{base}/out", f"{base}/ck")
        kept.append(out.count())
    seen, want = {}, []
    for times in deliveries:        # what a memory of four hours per key lets through
        fresh = {h * 3600 + s for h, s in times}
        new = 0
        for slot in range(4):
            own = {t for t in fresh if t // 3600 % 4 == slot} - seen.get(slot, set())
            new += len(own)
            times_kept = seen.get(slot, set()) | own
            if own:
                seen[slot] = {t for t in times_kept if t > max(times_kept) - 4 * 3600}
        want.append(new + (want[-1] if want else 0))
    assert kept == want and max(map(len, seen.values())) <= 3
    assert FirstArrival(4).remember == 4 * 3600


def test_dedupe_carries_only_named_columns(spark, tmp_path):
    source = str(tmp_path / "source")
    _deliver(spark, source, [tick_json("A", 1, 1.0)], 0)
    clean = ingest.event_time(ingest.parse_ticks(sf.tick_record_stream(spark, source)))
    kept = sf.stream_dedupe(clean, columns=["price"])
    assert set(kept.columns) == {"record_id", "symbol", "last_updated", "price", "event_timestamp"}
    assert {"source", "broker_time", "market_cap"} < set(sf.stream_dedupe(clean).columns)
