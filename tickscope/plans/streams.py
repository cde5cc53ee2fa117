"""Streaming queries over the stored tick topic, each run over everything available.

Every query starts a Structured Streaming job on the tick topic with a fresh
output and checkpoint under the work folder, lets it drain what is there
(``availableNow``), and returns the output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickscope.functions.parsing import parse_iso_utc
from tickscope.operators import alerts as al, features as feat, ingest, lateness, training as tr
from tickscope.plans.training import materialize
from tickscope.schemas import ALERT_RECORD, FEATURE_COLUMNS, QUOTE_POLL, TICK_RECORD
from tickscope.session import fresh_dir
from tickscope.sources import tables
from tickscope.sources.lake import lake_inventory as inventory
from tickscope.sources.topics import tail_stream, write_topic_stream
from tickscope.streaming import features as sf, jobs, overview
from tickscope.streaming.backfill import backfill_lake as backfill
from tickscope.streaming.tables import keep_current, latest_version


def _run(df: DataFrame, label: str, partition_by=None) -> DataFrame:
    spark = df.sparkSession
    base = fresh_dir(spark, label)
    return sf.run_available(df, f"{base}/out", f"{base}/checkpoint", partition_by)


def _source(root: str) -> str:
    return tables.table_path(root, "tick_records")


def replay_tick_stream(spark: SparkSession, root: str) -> DataFrame:
    """The whole tick topic streamed from its first record, undecoded."""
    out = _run(sf.tick_record_stream(spark, _source(root)), "replay")
    return out.select("record_id", "topic", "kafka_partition", "kafka_offset", "broker_time", "value")


def tail_tick_stream(spark: SparkSession, root: str) -> DataFrame:
    """Only records arriving after the stream starts (none, for a stored topic)."""
    folder, name = sf._split_file(spark, _source(root))
    return _run(tail_stream(spark, folder, TICK_RECORD, "parquet", file_glob=name), "tail")


def stream_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Window features emitted as event time passes each window's end."""
    out = _run(sf.stream_window_features(sf.market_stream(spark, _source(root))), "stream-features")
    return out.select(*FEATURE_COLUMNS)


def stream_dedupe_features(spark: SparkSession, root: str) -> DataFrame:
    """Window features over the tick stream after dropping repeated ticks.

    Repeats are dropped among all clean ticks (as the batch de-duplication
    does), and only then are ticks without an event time left out.
    """
    clean = ingest.event_time(ingest.drop_incomplete(ingest.parse_ticks(sf.tick_record_stream(spark, _source(root)))))
    deduped = sf.stream_dedupe(clean, columns=["price", "volume"]).filter(F.col("event_timestamp").isNotNull())
    out = _run(feat.window_features(deduped), "stream-dedupe-features")
    return out.select(*FEATURE_COLUMNS)


def stream_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 1, 5 and 15-minute means and 1-minute volatility on the stream."""
    out = _run(sf.stream_moving_averages(sf.market_stream(spark, _source(root))), "stream-moving-averages")
    return out.select("symbol", "window_start", "event_timestamp", "ma_1min", "ma_5min", "ma_15min",
                      "volatility_1min")


def stream_volume_change(spark: SparkSession, root: str) -> DataFrame:
    """Volume change and spike flags chained across emitted windows."""
    emitted = sf.stream_window_features(sf.market_stream(spark, _source(root)))
    base = fresh_dir(spark, "stream-volume-change")
    sf.start_volume_changes(emitted, base, f"{base}/checkpoint").awaitTermination()
    out = spark.read.parquet(f"{base}/changes")
    return out.select("symbol", "window_start", "event_timestamp", "volume_change_pct", "is_volume_anomaly",
                      "price_change_ratio", "is_price_spike")


def live_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running message statistics over the raw tick stream."""
    parsed = ingest.parse_ticks(sf.tick_record_stream(spark, _source(root)))
    base = fresh_dir(spark, "live-stats")
    return sf.run_complete(sf.live_stats(parsed), f"{base}/out", f"{base}/checkpoint", sf.sum_stats)


def publish_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the tick stream sent to an alert topic; the topic read back."""
    emitted = sf.stream_window_features(sf.market_stream(spark, _source(root)))
    alerts = feat.select_alerts(feat.flag_anomalies(feat.price_zscore(emitted)))
    base = fresh_dir(spark, "alert-topic")
    query = write_topic_stream(jobs.alert_json(alerts), f"{base}/topic", f"{base}/checkpoint",
                               trigger={"availableNow": True})
    query.awaitTermination()
    messages = spark.read.schema("value string").text(f"{base}/topic")
    back = F.from_json("value", "symbol string, event_timestamp string")
    return messages.select(back["symbol"].alias("symbol"),
                           parse_iso_utc(back["event_timestamp"]).alias("event_timestamp"), "value")


def write_clean_lake(spark: SparkSession, root: str) -> DataFrame:
    """Clean ticks appended by the stream to a lake partitioned by symbol, read back."""
    clean = ingest.clean_ticks(sf.tick_record_stream(spark, _source(root)))
    out = _run(clean, "clean-lake", partition_by=["symbol"])
    return out.select("record_id", "symbol", "event_timestamp", "price_usd", "volume_usd", "market_cap_usd",
                      "processed_timestamp")


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files and bytes per symbol partition of the clean lake the stream writes."""
    clean = ingest.clean_ticks(sf.tick_record_stream(spark, _source(root)))
    base = fresh_dir(spark, "clean-lake")
    sf.run_available(clean, f"{base}/out", f"{base}/checkpoint", ["symbol"])
    return inventory(spark, f"{base}/out")


def market_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The streaming job end to end; returns the scored windows it emitted."""
    base = fresh_dir(spark, "market-stream")
    layout = jobs.StreamLayout(f"{base}/lake", f"{base}/checkpoints")
    jobs.start_market_streams(spark, _source(root), layout)
    return jobs.scored_windows(spark, layout)


def stream_predictions(spark: SparkSession, root: str) -> DataFrame:
    """A trend model fitted on the stored windows, applied to the emitted windows of the stream."""
    features = materialize(feat.window_features(ingest.market_ticks(tables.tick_records(spark, root))),
                           "features")
    rows = tr.split_rows(tr.trend_training_set(features))
    model_path = fresh_dir(spark, "models") + "/trend_regression"
    tr.fit_trend_model(rows.filter(F.col("split") == "train"), model_path)
    emitted = sf.stream_window_features(sf.market_stream(spark, _source(root)))
    out = _run(jobs.stream_predictions(emitted, model_path), "predictions", partition_by=["symbol"])
    return out.select("symbol", "window_start", "event_timestamp", "probability", "prediction")


def late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """For each market tick in arrival order, the windows already closed when it arrived."""
    return lateness.late_ticks(ingest.market_ticks(tables.tick_records(spark, root)))


def stream_market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Latest values and trends per symbol, updated by every batch of the tick stream."""
    base = fresh_dir(spark, "overview")
    keep_current(sf.market_stream(spark, _source(root)), f"{base}/table", f"{base}/checkpoint", overview.overview_part,
                 overview.merge_overviews).awaitTermination()
    return overview.read_overview(latest_version(spark, f"{base}/table"))


def quote_poll_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stored quote responses as a stream: published to the tick topic as messages, which feed the streaming job.

    Returns the scored windows that the job emitted.
    """
    base = fresh_dir(spark, "quote-stream")
    polls = sf.tick_record_stream(spark, tables.table_path(root, "quote_polls"), QUOTE_POLL)
    sf.start_sink(ingest.quote_records(polls), f"{base}/topic", f"{base}/checkpoints/topic").awaitTermination()
    layout = jobs.StreamLayout(f"{base}/lake", f"{base}/checkpoints")
    jobs.start_market_streams(spark, f"{base}/topic", layout)
    return jobs.scored_windows(spark, layout)


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The alert stream gathered into incidents, updated by every batch."""
    base = fresh_dir(spark, "incidents")
    records = sf.tick_record_stream(spark, tables.table_path(root, "alert_records"), ALERT_RECORD)
    keep_current(al.only_alerts(al.decode_alerts(records)), f"{base}/table", f"{base}/checkpoint", overview.incident_part,
                 overview.merge_incidents).awaitTermination()
    return overview.read_incidents(latest_version(spark, f"{base}/table"))


def backfill_lake(spark: SparkSession, root: str) -> DataFrame:
    """The clean lake that the stream writes, filled up from stored quote responses; returns the added quotes."""
    base = fresh_dir(spark, "clean-lake")
    clean = ingest.clean_ticks(sf.tick_record_stream(spark, _source(root)))
    sf.start_sink(clean, f"{base}/out", f"{base}/checkpoint", partition_by=["symbol"]).awaitTermination()
    return backfill(tables.quote_polls(spark, root), f"{base}/out")
