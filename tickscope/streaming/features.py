"""Streaming sources and windowed operators over the tick topic.

Each operator takes a streaming frame and returns one; ``run_available``
drives a query over everything currently in its source and reads the result
back, which is how batch comparisons and one-off replays run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tickscope.functions.timegroups import interval_us, time_us
from tickscope.operators import features as feat, ingest
from tickscope.schemas import FEATURE_COLUMNS, TICK_COLUMNS, TICK_RECORD
from tickscope.sources.files import remove
from tickscope.sources.lake import read_lake, to_folder_text
from tickscope.sources.topics import refuse_new_checkpoint, replay_stream
from tickscope.streaming.state import NAN_FLAG, ROCKSDB_PROVIDER, FirstArrival

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
NO_DELAY = "0 seconds"
# Ticks are resent up to two days later; repeats are remembered for three.
REMEMBER_HOURS = 72
WRITERS_PER_FOLDER = 4


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A stored table may be one Parquet file or a folder; streams read folders."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return str(hpath.getParent()), hpath.getName()
    return path, None


def tick_record_stream(spark: SparkSession, path: str, schema: T.StructType = TICK_RECORD, fmt: str = "parquet",
                       options: dict | None = None) -> DataFrame:
    """The tick topic replayed as a stream, schema declared up front.

    ``options`` reach the source, so they can pace it (``maxFilesPerTrigger`` for files,
    ``maxOffsetsPerTrigger`` for Kafka, whose path is ``"servers/topic"``).
    """
    if fmt == "kafka":
        return replay_stream(spark, path, schema, fmt, options=options)
    folder, name = _split_file(spark, path)
    return replay_stream(spark, folder, schema, fmt, file_glob=name, options=options)


def with_watermark(ticks: DataFrame, delay: str = NO_DELAY) -> DataFrame:
    """Market ticks with lateness bounded by a watermark on event time."""
    return ticks.withWatermark("event_timestamp", delay)


def stream_window_features(ticks: DataFrame, size: str = feat.WINDOW_SIZE, slide: str = feat.WINDOW_SLIDE,
                           delay: str = NO_DELAY) -> DataFrame:
    """Window features emitted once per window when the watermark passes its end."""
    return feat.window_features(with_watermark(ticks, delay), size, slide)


def flag_nans(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add a NaN flag beside each double column before a Python processor."""
    return df.withColumns({NAN_FLAG + c: F.coalesce(F.isnan(c), F.lit(False)) for c in columns})


def restore_nans(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Put NaN back where a flag says so; ``columns`` maps column -> flag column."""
    out = df.withColumns({c: F.when(F.col(flag), F.lit(float("nan"))).otherwise(F.col(c))
                          for c, flag in columns.items()})
    return out.drop(*set(columns.values()))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed Python state needs the RocksDB state store; set it before a query starts."""
    if spark.conf.get(STATE_PROVIDER_CONF, "") != ROCKSDB_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def stream_dedupe(ticks: DataFrame, delay: str = NO_DELAY, remember_hours: int = REMEMBER_HOURS,
                  columns: Sequence[str] = ("broker_time", *TICK_COLUMNS)) -> DataFrame:
    """Drop repeated ticks on a stream: first arrival per (symbol, last_updated).

    Rows without last_updated pass. Event time stays the watermark column. A repeat
    is found for as long as its update time is less than ``remember_hours`` behind
    the symbol's newest ones; later repeats pass, as ticks that are new do.

    ``columns`` go along with the record's id, its key and event time. Each costs time on its way through Python, so
    name only those that are used afterwards.
    """
    use_rocksdb_state(ticks.sparkSession)
    cols = list(dict.fromkeys(["record_id", *columns, "symbol", "last_updated", "event_timestamp"]))
    doubles = [f.name for f in ticks.select(*cols).schema.fields if isinstance(f.dataType, T.DoubleType)]
    rows = flag_nans(with_watermark(ticks.select(*cols), delay), doubles)
    # One text key per (symbol, hour of last_updated): keyed state addresses a
    # single key column reliably, the JSON form cannot collide across symbols,
    # and a busy symbol spreads over its hours. Hours come round again, so that
    # new ones replace old ones in the state. Rows without last_updated are
    # spread by record_id; they pass without state.
    hour = F.pmod(F.floor(F.col("last_updated") / F.lit(3600)), F.lit(remember_hours))
    spread_key = F.struct("symbol", F.pmod(F.col("record_id"), F.lit(64)).alias("slot"))
    keyed = rows.withColumn("dedupe_key", F.when(F.col("last_updated").isNull(), F.to_json(spread_key))
                            .otherwise(F.to_json(F.struct("symbol", hour.alias("hour")))))
    kept = keyed.groupBy("dedupe_key").transformWithStateInPandas(
        statefulProcessor=FirstArrival(remember_hours), outputStructType=rows.schema, outputMode="Append",
        timeMode="None", eventTimeColumnName="event_timestamp")
    return restore_nans(kept, {c: NAN_FLAG + c for c in doubles})


def stream_moving_averages(ticks: DataFrame, size: str = feat.WINDOW_SIZE, slide: str = feat.WINDOW_SLIDE,
                           horizons: dict[str, str] | None = None, delay: str = NO_DELAY) -> DataFrame:
    """Trailing means over several horizons and the shortest one's deviation, on a stream.

    One sliding window of the longest horizon per symbol; each horizon is a
    conditional aggregate over the ticks within it of the window end. Rows are
    kept for window ends whose ``size`` window holds a tick, matching the
    emitted feature windows.
    """
    horizons = dict(horizons or feat.MA_HORIZONS)
    longest = max(horizons.values(), key=interval_us)
    end_us = time_us(F.col("_w.end"))
    t = time_us("event_timestamp")
    within = {name: t >= end_us - F.lit(interval_us(h)) for name, h in horizons.items()}
    size_in = t >= end_us - F.lit(interval_us(size))
    shortest = min(horizons, key=lambda n: interval_us(horizons[n]))
    vol_name = "volatility_" + shortest.split("_", 1)[1]
    rows = with_watermark(ticks, delay).withColumn("_w", F.window("event_timestamp", longest, slide))
    aggs = [F.avg(F.when(cond, F.col("price"))).alias(name) for name, cond in within.items()]
    aggs += [F.stddev_samp(F.when(within[shortest], F.col("price"))).alias(vol_name),
             F.count(F.when(size_in, F.lit(1))).alias("_in_size")]
    out = rows.groupBy("symbol", "_w").agg(*aggs).filter(F.col("_in_size") > 0)
    return out.select("symbol",
                      F.timestamp_micros(end_us - F.lit(interval_us(size))).alias("window_start"),
                      F.col("_w.end").alias("event_timestamp"), *horizons.keys(), vol_name)


def start_volume_changes(features: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Start a query that compares every emitted window with the symbol's one before it; rows go to ``path``/changes.

    Windows are emitted in order of time, so all that a batch needs of the past is each symbol's last window. That table
    is kept beside the output, one version per batch; inside a batch Spark orders the windows by (symbol, day). A batch
    that is run again writes the same again.
    """
    own: list[str] = []

    def write(rows: DataFrame, part: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{path}/{part}")
        return rows.sparkSession.read.parquet(f"{path}/{part}")

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        windows = write(batch.select(*FEATURE_COLUMNS), f"windows/{number}").withColumn("is_new", F.lit(True))
        if number:
            windows = windows.unionByName(spark.read.parquet(f"{path}/last/{number - 1}").withColumn("is_new", F.lit(False)))
        write(volume_changes(feat.with_previous_window(windows).where("is_new")), f"changes/batch={number}")
        last = F.max_by(F.struct(*FEATURE_COLUMNS), "event_timestamp").alias("w")
        write(windows.groupBy("symbol").agg(last).select("w.*"), f"last/{number}")
        remove(spark, f"{path}/windows/{number}")
        own.append(f"{path}/last/{number}")
        if len(own) > 2:
            remove(spark, own.pop(0))

    return (features.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
            .trigger(**(trigger or {"availableNow": True})).start())


def volume_changes(chained: DataFrame, pct: float = feat.VOLUME_SPIKE_PCT, ratio: float = feat.PRICE_SPIKE_RATIO) -> DataFrame:
    """Volume change, volume spike and price spike flags of windows that know the one before them."""
    v, pv = F.col("volume"), F.col("prev_volume")
    p, pp = F.col("price"), F.col("prev_price")
    vol_pct = F.when(pv.isNotNull() & v.isNotNull() & (pv != 0), (v - pv) / pv * F.lit(100.0))
    change = F.when(pp.isNotNull() & (pp != 0) & ~F.isnan(p) & ~F.isnan(pp), p / pp - F.lit(1.0))
    return chained.select(
        "symbol", "window_start", "event_timestamp", vol_pct.alias("volume_change_pct"),
        F.coalesce(vol_pct > F.lit(pct), F.lit(False)).alias("is_volume_anomaly"),
        change.alias("price_change_ratio"),
        F.coalesce(F.abs(change) > F.lit(ratio), F.lit(False)).alias("is_price_spike"))


def live_stats(parsed: DataFrame) -> DataFrame:
    """Running statistics per symbol (complete mode); ``sum_stats`` adds them up. State is one row per symbol."""
    return parsed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"), F.max_by("price", "record_id").alias("price"), F.max("record_id").alias("last_id"),
        F.sum("price_change_24h").alias("change"), F.count("price_change_24h").alias("changes"))


def sum_stats(by_symbol: DataFrame) -> DataFrame:
    """Message count, distinct symbols, last price and mean change over all symbols."""
    return by_symbol.agg(
        F.coalesce(F.sum("messages"), F.lit(0)).alias("message_count"), F.count("symbol").alias("symbol_count"),
        F.max_by("price", "last_id").alias("last_price"),
        F.try_divide(F.sum("change"), F.sum("changes")).alias("avg_change_24h"))


def start_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
               partition_by: list[str] | None = None, trigger: dict | None = None,
               output_mode: str = "append", writers: int = WRITERS_PER_FOLDER):
    """Start a streaming write; refuses a fresh checkpoint on an output that has data.

    With ``partition_by``, up to ``writers`` tasks share a folder in each batch: raise it where one key holds more than
    a few tasks can write, and compact the many files of the other keys from time to time.
    """
    refuse_new_checkpoint(df.sparkSession, path, checkpoint)
    if partition_by:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(writers))
        df = to_folder_text(df.repartition(*partition_by, salt), partition_by)
    writer = (df.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def run_available(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                  merge_schema: bool = False) -> DataFrame:
    """Process everything currently in the source, then read the output back."""
    query = start_sink(df, path, checkpoint, partition_by=partition_by)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return read_lake(df.sparkSession, path, merge_schema)


def run_complete(df: DataFrame, path: str, checkpoint: str, finish=lambda rows: rows) -> DataFrame:
    """Run a complete-mode aggregate over everything available; each batch replaces the table by ``finish`` of it."""
    def replace(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(path)

    query = (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(replace).trigger(availableNow=True).start())
    query.awaitTermination()
    return df.sparkSession.read.parquet(path)


def clean_schema(spark: SparkSession) -> T.StructType:
    """Schema of the clean layer (for reading it back as a stream)."""
    empty = spark.createDataFrame([], TICK_RECORD)
    return ingest.clean_ticks(empty).schema


def market_stream(spark: SparkSession, path: str) -> DataFrame:
    """Market ticks (complete, with event time) decoded from the replayed topic."""
    return ingest.market_ticks(tick_record_stream(spark, path))
