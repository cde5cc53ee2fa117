"""Sliding-window price features, z-scores, anomaly flags and alerts.

The window aggregate is a plain ``groupBy(window, symbol)``: Spark computes
partial aggregates before the shuffle, so a symbol with a large share of the
ticks costs one small partial row per task and window, not one hot task.
Operators that look at neighbouring windows (previous window, ±horizon range
frames) work on feature rows split into (symbol, day) buckets; see
``tickscope.functions.timegroups``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickscope.functions.ordering import recency_key
from tickscope.functions.timegroups import DAY_US, interval_us, previous_row, time_us, with_halo
from tickscope.schemas import ALERT_COLUMNS

# Defaults of the streaming feature job: one-minute windows every thirty seconds,
# a z-score above three is an anomaly, and a score above five is critical.
WINDOW_SIZE = "1 minute"
WINDOW_SLIDE = "30 seconds"
Z_THRESHOLD = 3.0
CRITICAL_SCORE = 5.0
# Volume and price spike rules: a rise of more than 200 percent over the previous
# window, and a move of more than ten percent from the previous window's price.
VOLUME_SPIKE_PCT = 200.0
PRICE_SPIKE_RATIO = 0.10
# Pump-and-dump rule: a peak within fifteen minutes of a 10% rise and a 10% fall.
PUMP_HORIZON = "15 minutes"
PUMP_RATIO = 0.10
# Trailing horizons of the moving averages; volatility uses the shortest.
MA_HORIZONS = {"ma_1min": "1 minute", "ma_5min": "5 minutes", "ma_15min": "15 minutes"}


def window_features(ticks: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Per symbol and epoch-aligned window ``[start, start + size)``.

    Mean price, sample deviation (null for one tick), the closing price and
    volume of the latest tick (by event time, then record_id), and the tick
    count. ``event_timestamp`` is the window end. Works on streams as well.
    """
    key = recency_key()
    agg = (ticks.groupBy("symbol", F.window("event_timestamp", size, slide).alias("w"))
           .agg(F.avg("price").alias("price_mean"),
                F.stddev_samp("price").alias("price_stddev"),
                F.max_by("price", key).alias("price"),
                F.max_by("volume", key).alias("volume"),
                F.count(F.lit(1)).alias("tick_count")))
    return agg.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("event_timestamp"),
        "price_mean", "price_stddev",
        "price",
        "volume",
        F.lit(0.0).alias("volume_change_pct"),
        "tick_count",
    )


def price_zscore(features: DataFrame) -> DataFrame:
    """Distance of the closing price from the window mean, in deviations.

    A null or NaN deviation becomes 0 first, and a zero deviation scores 0, so
    single-tick windows and windows holding a NaN price score 0.
    """
    std = F.col("price_stddev")
    std = F.when(std.isNull() | F.isnan(std), F.lit(0.0)).otherwise(std)
    scored = features.withColumn("price_stddev", std)
    z = F.when(F.col("price_stddev") == 0, F.lit(0.0)).otherwise(
        (F.col("price") - F.col("price_mean")) / F.col("price_stddev"))
    return scored.withColumn("price_zscore", z)


def flag_anomalies(scored: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Flag windows whose |z| is strictly above the threshold."""
    price_flag = F.abs(F.col("price_zscore")) > F.lit(threshold)
    return (scored.withColumn("is_price_anomaly", price_flag)
            .withColumn("is_volume_anomaly", F.lit(False))
            .withColumn("is_anomaly", F.col("is_price_anomaly") | F.col("is_volume_anomaly"))
            .withColumn("anomaly_score", F.when(F.col("is_price_anomaly"), F.abs(F.col("price_zscore")))
                        .otherwise(F.lit(0.0))))


def score_windows(ticks: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                  threshold: float = Z_THRESHOLD) -> DataFrame:
    """window_features, price_zscore and flag_anomalies in one plan."""
    return flag_anomalies(price_zscore(window_features(ticks, size, slide)), threshold)


def select_alerts(flagged: DataFrame) -> DataFrame:
    """Anomalous windows as alert rows with ``event_type = 'ALERT'``."""
    return (flagged.filter(F.col("is_anomaly"))
            .withColumn("event_type", F.lit("ALERT"))
            .select(*ALERT_COLUMNS))


def moving_averages(ticks: DataFrame, features: DataFrame | None = None,
                    size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                    horizons: dict[str, str] | None = None) -> DataFrame:
    """Trailing mean prices over several horizons, and the shortest one's deviation.

    For each feature row ending at ``t``: the mean price of the symbol's ticks
    in ``[t - h, t)`` for every horizon ``h``. Horizons are whole numbers of
    slides, so ticks are first summed into slide-long panes per symbol (a hash
    aggregate). Panes and window ends then share one window per symbol and day,
    whose frames reach back over the panes; those near the end of a day are
    copied to the next. The horizon equal to the window size is the window mean
    itself. The deviation is that of windows as long as the shortest horizon.
    """
    horizons = dict(horizons or MA_HORIZONS)
    if features is None:
        features = window_features(ticks, size, slide)
    slide_us, size_us = interval_us(slide), interval_us(size)
    steps = {name: interval_us(h) // slide_us for name, h in horizons.items()}
    for name, h in horizons.items():
        if interval_us(h) % slide_us:
            raise ValueError(f"horizon {h} is not a whole number of slides ({slide})")
    longest = max(steps.values())
    bucket = max(DAY_US // slide_us, 4 * longest)
    first_name = min(steps, key=steps.get)
    vol_name = "volatility_" + first_name.split("_", 1)[1]

    at = F.floor(time_us("event_timestamp") / F.lit(slide_us))
    panes = (ticks.groupBy("symbol", at.alias("_at"))
             .agg(F.sum("price").alias("_sum"), F.count("price").alias("_n")))
    home, reach = F.floor(F.col("_at") / bucket), F.floor((F.col("_at") + longest) / bucket)
    panes = panes.withColumn("_bucket", F.explode(F.array_distinct(F.array(home, reach))))
    ends = features.select("symbol", at.alias("_at"), "window_start", "event_timestamp", F.col("price_stddev").alias(vol_name),
                           F.col("price_mean").alias("_mean")).withColumn("_bucket", home)
    order = Window.partitionBy("symbol", "_bucket").orderBy("_at")
    trailing = {name: F.try_divide(F.sum("_sum").over(order.rangeBetween(-k, -1)), F.sum("_n").over(order.rangeBetween(-k, -1)))
                for name, k in steps.items()}
    out = ends.unionByName(panes, allowMissingColumns=True).withColumns(trailing).where("window_start IS NOT NULL")
    if interval_us(horizons[first_name]) != size_us:
        deviation = window_features(ticks, horizons[first_name], slide).select(
            "symbol", "event_timestamp", F.col("price_stddev").alias(vol_name))
        out = out.drop(vol_name).join(deviation, ["symbol", "event_timestamp"], "left")
    for name, h in horizons.items():
        if interval_us(h) == size_us:
            out = out.withColumn(name, F.col("_mean"))
    return out.select("symbol", "window_start", "event_timestamp", *horizons.keys(), vol_name)


def with_previous_window(features: DataFrame, values=("price", "volume")) -> DataFrame:
    """Add ``prev_<value>`` from the symbol's preceding feature row."""
    return previous_row(features, "symbol", "event_timestamp", list(values))


def volume_change(features: DataFrame) -> DataFrame:
    """Percent change of the closing volume from the symbol's previous window."""
    prev = with_previous_window(features, ["volume"])
    v, p = F.col("volume"), F.col("prev_volume")
    pct = F.when(p.isNotNull() & v.isNotNull() & (p != 0), (v - p) / p * F.lit(100.0))
    return prev.withColumn("volume_change_pct", pct)


def volume_spikes(flagged: DataFrame, pct: float = VOLUME_SPIKE_PCT) -> DataFrame:
    """Fold volume rises above ``pct`` percent into the anomaly flags."""
    changed = volume_change(flagged.drop("volume_change_pct"))
    spike = F.coalesce(F.col("volume_change_pct") > F.lit(pct), F.lit(False))
    return (changed.withColumn("is_volume_anomaly", spike)
            .withColumn("is_anomaly", F.col("is_price_anomaly") | F.col("is_volume_anomaly")))


def price_spikes(features: DataFrame, ratio: float = PRICE_SPIKE_RATIO) -> DataFrame:
    """Flag closing prices that moved more than ``ratio`` from the previous window."""
    prev = with_previous_window(features, ["price"])
    p, q = F.col("price"), F.col("prev_price")
    change = F.when(q.isNotNull() & (q != 0) & ~F.isnan(p) & ~F.isnan(q), p / q - F.lit(1.0))
    return (prev.withColumn("price_change_ratio", change)
            .withColumn("is_price_spike",
                        F.coalesce(F.abs(F.col("price_change_ratio")) > F.lit(ratio), F.lit(False))))


def pump_and_dump(features: DataFrame, horizon: str = PUMP_HORIZON,
                  ratio: float = PUMP_RATIO) -> DataFrame:
    """Price peaks reached by a rise above ``ratio`` and followed by a fall above it.

    For a window closing at ``p`` at time ``t``: no window of the symbol within
    ``horizon`` either side closes higher, ``p`` is above the lowest close in
    ``[t - h, t)`` by more than ``ratio`` of that close's size, and above the lowest
    in ``(t, t + h]`` by more than ``ratio`` of its own. Prices may be zero or
    negative; a percentage of zero is null. Range frames run per (symbol, day)
    bucket with a halo.
    """
    h = interval_us(horizon)
    rows = features.filter(F.col("price").isNotNull() & ~F.isnan("price")).select(
        "symbol", "event_timestamp", "price")
    halo = with_halo(rows, "event_timestamp", h).withColumn("_t", time_us("event_timestamp"))
    w = Window.partitionBy("symbol", "_bucket").orderBy("_t")
    scored = (halo
              .withColumn("low_before", F.min("price").over(w.rangeBetween(-h, -1)))
              .withColumn("low_after", F.min("price").over(w.rangeBetween(1, h)))
              .withColumn("_high", F.max("price").over(w.rangeBetween(-h, h)))
              .filter("_home"))
    p, before, after = F.col("price"), F.col("low_before"), F.col("low_after")
    peaks = scored.filter((F.col("_high") <= p) & (p - before > F.abs(before) * F.lit(ratio))
                          & (p - after > F.abs(p) * F.lit(ratio)))

    def percent(change, base):
        return F.when(base != 0, change / F.abs(base) * F.lit(100.0))

    return peaks.select("symbol", "event_timestamp", p.alias("peak_price"), "low_before", "low_after",
                        percent(p - before, before).alias("rise_pct"), percent(p - after, p).alias("fall_pct"))


def forward_labels(features: DataFrame, horizon: str = WINDOW_SIZE) -> DataFrame:
    """Label 1 when the symbol's window ending ``horizon`` later closes higher.

    An equi-join on (symbol, end + horizon): rows without such a window drop.
    """
    h = interval_us(horizon)
    now = features.select("symbol", "event_timestamp", "price",
                          F.timestamp_micros(time_us("event_timestamp") + F.lit(h)).alias("_next_t"))
    nxt = features.select("symbol", F.col("event_timestamp").alias("_next_t"),
                          F.col("price").alias("next_price"))
    joined = now.join(nxt, ["symbol", "_next_t"], "inner")
    label = F.coalesce((F.col("next_price") > F.col("price")) & ~F.isnan("price")
                       & ~F.isnan("next_price"), F.lit(False)).cast("int")
    return joined.select("symbol", "event_timestamp", "price", "next_price", label.alias("label"))
