"""Market reports over clean ticks: snapshots, movers, shares, trends, history.

Per-symbol results are partial aggregates (``groupBy("symbol")`` with map-side
combining), so a symbol with a large share of the ticks does not make a hot
task. Per-symbol top-n uses a ranked window that Spark limits before the
shuffle, and whole-table orderings use a distributed numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tickscope.functions.ordering import recency_key, with_position
from tickscope.functions.timegroups import time_us
from tickscope.session import fresh_dir

MEASURES = ["price", "market_cap", "volume", "price_change_24h", "last_updated"]
# Trend arrays keep the latest 60 ticks; the symbol list marks the first two.
SPARKLINE_POINTS = 60
HOUR_US = 3_600_000_000
DEFAULT_SELECTION = 2


def _known(col: str, dtype: str):
    c = F.col(col)
    return c.isNotNull() if dtype in ("bigint", "int") else c.isNotNull() & ~F.isnan(c)


def latest_snapshot(ticks: DataFrame, with_tick_count: bool = False) -> DataFrame:
    """Per symbol, each measure's latest known value, each skipping gaps on its own.

    "Latest" is the greatest event time, ties to the higher record_id, among the
    symbol's ticks where that measure is neither null nor NaN.
    """
    types = dict(ticks.dtypes)
    key = recency_key()
    aggs = [F.max_by(F.col(m), F.when(_known(m, types[m]), key)).alias(m) for m in MEASURES]
    aggs.append(F.max("event_timestamp").alias("latest_event_timestamp"))
    if with_tick_count:
        aggs.append(F.count(F.lit(1)).alias("tick_count"))
    return ticks.groupBy("symbol").agg(*aggs)


def market_summary(ticks: DataFrame) -> DataFrame:
    """One row: total latest volume, mean latest change, symbol and tick counts."""
    snap = latest_snapshot(ticks, with_tick_count=True)
    return snap.agg(
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
        F.avg("price_change_24h").alias("avg_change_24h"),
        F.count(F.lit(1)).alias("symbol_count"),
        F.coalesce(F.sum("tick_count"), F.lit(0)).cast("bigint").alias("tick_count"),
    )


def top_movers(snapshot: DataFrame) -> DataFrame:
    """The symbols with the highest and the lowest latest change; ties to the lower symbol."""
    rows = snapshot.filter(F.col("price_change_24h").isNotNull())
    change = F.col("price_change_24h")
    best = F.min(F.struct((-change).alias("k"), F.col("symbol").alias("s"), change.alias("c")))
    worst = F.min(F.struct(change.alias("k"), F.col("symbol").alias("s"), change.alias("c")))
    agg = rows.agg(best.alias("g"), worst.alias("l"))
    return agg.select(F.col("g.s").alias("gainer_symbol"), F.col("g.c").alias("gainer_change"),
                      F.col("l.s").alias("loser_symbol"), F.col("l.c").alias("loser_change"))


def volume_share(snapshot: DataFrame) -> DataFrame:
    """Each symbol's share of the summed latest volume (one-row total, broadcast)."""
    rows = snapshot.filter(F.col("volume").isNotNull()).select("symbol", "volume")
    total = rows.agg(F.sum("volume").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("volume") / F.col("_total"))
    return rows.crossJoin(F.broadcast(total)).select("symbol", "volume", share.alias("volume_share"))


def list_symbols(ticks: DataFrame, default_count: int = DEFAULT_SELECTION) -> DataFrame:
    """Distinct symbols by code point, numbered, the first few marked as default."""
    symbols = ticks.select("symbol").distinct()
    ranked = with_position(symbols, [F.col("symbol").asc()], as_int=True)
    return ranked.select("position", "symbol", (F.col("position") <= default_count).alias("is_default"))


def default_symbols(ticks: DataFrame, default_count: int = DEFAULT_SELECTION) -> DataFrame:
    """The first ``default_count`` symbols by code point (a top-k, not a sort)."""
    return ticks.select("symbol").distinct().orderBy("symbol").limit(default_count)


def symbol_detail(ticks: DataFrame) -> DataFrame:
    """Per symbol, price and change of its very last tick (gaps kept) and its tick count."""
    key = recency_key()
    return ticks.groupBy("symbol").agg(*[F.max_by(c, key).alias(c) for c in ("price", "price_change_24h")],
                                       F.count(F.lit(1)).alias("tick_count"))


def symbol_series(ticks: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Time, price and volume of every tick of the chosen symbols.

    An explicit list becomes an ``isin`` filter that prunes lake partitions; by
    default the chosen symbols are the default selection of ``list_symbols``,
    a two-row table joined by broadcast.
    """
    cols = ["record_id", "symbol", "event_timestamp", "price", "volume"]
    if symbols is not None:
        return ticks.filter(F.col("symbol").isin(list(symbols))).select(*cols)
    chosen = default_symbols(ticks)
    return ticks.join(F.broadcast(chosen), ["symbol"], "left_semi").select(*cols)


def rebase_prices(ticks: DataFrame) -> DataFrame:
    """Each tick's price as a percent change from its symbol's first price.

    The first prices are stored, so their size is known before they are joined: Spark broadcasts them while they are
    small, and the ticks stay where they are. A first price that is NaN or not positive rebases the symbol's rows to 0.
    """
    path = fresh_dir(ticks.sparkSession, "first-prices")
    ticks.groupBy("symbol").agg(F.min_by("price", recency_key()).alias("_first")).write.parquet(path)
    f = F.col("_first")
    norm = F.when(F.isnan(f) | (f <= 0), F.lit(0.0)).otherwise((F.col("price") - f) / f * F.lit(100.0))
    return (ticks.join(ticks.sparkSession.read.parquet(path), ["symbol"], "inner")
            .select("record_id", "symbol", "event_timestamp", "price", norm.alias("norm_price")))


def sparklines(ticks: DataFrame, n: int = SPARKLINE_POINTS) -> DataFrame:
    """Per symbol, its last ``n`` prices and volumes, oldest first, gaps kept.

    The rank filter is limited per partition before the shuffle, so at most
    ``n`` rows per symbol and partition move.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("event_timestamp").desc(), F.col("record_id").desc())
    recent = (ticks.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") <= n)
              .select("symbol", F.struct("event_timestamp", "record_id", "price", "volume").alias("p")))
    pts = F.array_sort(F.collect_list("p"))
    return (recent.groupBy("symbol").agg(pts.alias("_pts"))
            .select("symbol", F.transform("_pts", lambda x: x["price"]).alias("price_trend"),
                    F.transform("_pts", lambda x: x["volume"]).alias("volume_trend")))


def tick_history(ticks: DataFrame) -> DataFrame:
    """All ticks by event time, then symbol, then record_id, numbered from 1."""
    ranked = with_position(ticks.select("record_id", "symbol", "event_timestamp", "price"),
                           [F.col("event_timestamp").asc(), F.col("symbol").asc(), F.col("record_id").asc()])
    return ranked.select("position", "record_id", "symbol", "event_timestamp", "price")


def change_ranking(snapshot: DataFrame) -> DataFrame:
    """The snapshot by 24-hour change ascending, nulls last, ties by symbol."""
    ranked = with_position(snapshot.select("symbol", "price_change_24h", "price"),
                           [F.col("price_change_24h").asc_nulls_last(), F.col("symbol").asc()], as_int=True)
    return ranked.select("position", "symbol", "price_change_24h", "price")


def recent_ticks(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest-arriving records (highest record_id), oldest first."""
    last = parsed.orderBy(F.col("record_id").desc()).limit(n)
    order = Window.orderBy(F.col("record_id").asc())
    return last.select(F.row_number().over(order).cast("int").alias("position"),
                       "record_id", "symbol", "price", "timestamp")


def market_overview(ticks: DataFrame, n: int = SPARKLINE_POINTS) -> DataFrame:
    """Latest price, change and volume beside the trend arrays, per symbol."""
    snap = latest_snapshot(ticks).select("symbol", "price", "price_change_24h", "volume")
    return snap.join(sparklines(ticks, n), ["symbol"], "left")


def ohlc_candles(ticks: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Open, high, low and close price per symbol and epoch-aligned interval.

    Open and close are the prices of the interval's first and last tick (by
    event time, then record_id), as they are; high and low skip NaN prices.
    Volume is the last tick's rolling 24-hour volume, which is a level, not a
    flow, so it is not summed. A partial aggregate per (symbol, interval).
    """
    price = F.col("price")
    finite = F.when(~F.isnan(price), price)
    key = recency_key()
    agg = (ticks.groupBy("symbol", F.window("event_timestamp", interval).alias("w"))
           .agg(F.min_by(price, key).alias("open"), F.max(finite).alias("high"), F.min(finite).alias("low"),
                F.max_by(price, key).alias("close"), F.max_by("volume", key).alias("volume"),
                F.count(F.lit(1)).alias("tick_count")))
    return agg.select("symbol", F.col("w.start").alias("candle_start"), F.col("w.end").alias("candle_end"),
                      "open", "high", "low", "close", "volume", "tick_count")


def _hour(ts: str = "event_timestamp"):
    """UTC clock hours since the epoch."""
    return F.floor(time_us(ts) / F.lit(HOUR_US))


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """(symbol, hour, change): the close of each UTC clock hour against that of the hour just before.

    One row per symbol and hour after a partial aggregate; the window over a symbol holds its hours, not its ticks.
    """
    closes = ticks.groupBy("symbol", _hour().alias("hour")).agg(F.max_by("price", recency_key()).alias("close"))
    order = Window.partitionBy("symbol").orderBy("hour")
    before = closes.withColumns({"_hour": F.lag("hour").over(order), "_close": F.lag("close").over(order)})
    return before.where("_hour = hour - 1").select("symbol", "hour", (F.col("close") / F.col("_close") - 1).alias("change"))


def coin_correlations(ticks: DataFrame, least_hours: int = 2) -> DataFrame:
    """Pearson correlation of hourly returns for every pair of symbols with ``least_hours`` common hours.

    Pairs form only inside an hour, and are summed up before they are shuffled. The correlation is null when either
    symbol's returns in the common hours are all equal.
    """
    returns = hourly_returns(ticks)
    a = returns.select("hour", F.col("symbol").alias("symbol_a"), F.col("change").alias("x"))
    b = returns.select("hour", F.col("symbol").alias("symbol_b"), F.col("change").alias("y"))
    pairs = a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("common_hours"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("r"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("vary"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r")))
    return pairs.where(F.col("common_hours") >= least_hours).select(
        "symbol_a", "symbol_b", "common_hours", F.when(F.col("vary"), bounded).alias("correlation"))


def market_history(ticks: DataFrame) -> DataFrame:
    """The whole market at the end of each UTC clock hour with ticks: summed values, mean change and symbol count.

    Each symbol keeps its latest known measures, each on its own, until newer ones come. They are found per symbol and
    hour, then carried over the hours up to the symbol's next ones, so the sums are of values, never of differences.
    """
    measures = ["market_cap", "volume", "price_change_24h"]
    key = recency_key()
    hourly = ticks.groupBy("symbol", _hour().alias("hour")).agg(
        *[F.max_by(m, F.when(_known(m, "double"), key)).alias(m) for m in measures], F.count(F.lit(1)).alias("n"))
    hours = hourly.groupBy("hour").agg(F.sum("n").alias("tick_count"))
    so_far = Window.partitionBy("symbol").orderBy("hour")
    last = hourly.agg(F.max("hour").alias("_last"))
    known = (hourly.withColumns({m: F.last(m, ignorenulls=True).over(so_far) for m in measures})
             .withColumn("_next", F.lead("hour").over(so_far)).crossJoin(F.broadcast(last)))
    carried = known.select(F.explode(F.sequence("hour", F.coalesce(F.col("_next") - 1, F.col("_last")))).alias("hour"), *measures)
    totals = carried.groupBy("hour").agg(
        F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("total_market_cap"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
        F.avg("price_change_24h").alias("avg_change_24h"), F.count(F.lit(1)).alias("symbol_count"))
    return hours.join(totals, "hour").select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour"), "total_market_cap", "total_volume", "avg_change_24h",
        "symbol_count", "tick_count")
