"""The market overview and alert incidents, kept current while records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tickscope.functions.ordering import recency_key
from tickscope.functions.timegroups import interval_us, time_us
from tickscope.operators.market import SPARKLINE_POINTS

LATEST = ("price", "price_change_24h", "volume")
INCIDENT_GAP = "15 minutes"


def overview_part(ticks: DataFrame, n: int = SPARKLINE_POINTS) -> DataFrame:
    """Per symbol: each measure's latest known value with its place in time, and the ``n`` latest ticks, newest first."""
    ranked = ticks.withColumn("_key", recency_key())
    newest = Window.partitionBy("symbol").orderBy(F.col("_key").desc())
    recent = (ranked.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n).groupBy("symbol")
              .agg(F.sort_array(F.collect_list(F.struct("_key", "price", "volume")), asc=False).alias("recent")))
    known = {m: F.when(F.col(m).isNotNull() & ~F.isnan(m), F.col("_key")) for m in LATEST}
    latest = ranked.groupBy("symbol").agg(*[F.max_by(m, key).alias(m) for m, key in known.items()],
                                          *[F.max(key).alias(f"{m}_key") for m, key in known.items()])
    return latest.join(recent, "symbol")


def merge_overviews(parts: DataFrame, n: int = SPARKLINE_POINTS) -> DataFrame:
    """One overview from several over different ticks; the order of the parts doesn't matter."""
    recent = F.slice(F.sort_array(F.flatten(F.collect_list("recent")), asc=False), 1, n)
    return parts.groupBy("symbol").agg(
        *[F.max_by(m, f"{m}_key").alias(m) for m in LATEST], *[F.max(f"{m}_key").alias(f"{m}_key") for m in LATEST],
        recent.alias("recent"))


def read_overview(state: DataFrame) -> DataFrame:
    """The overview as ``market_overview`` gives it: trends run from the oldest tick to the newest."""
    trend = lambda name: F.reverse(F.transform("recent", lambda x: x[name])).alias(f"{name}_trend")
    return state.select("symbol", *LATEST, trend("price"), trend("volume"))


def merge_incidents(parts: DataFrame, gap: str = INCIDENT_GAP) -> DataFrame:
    """Join a symbol's incidents that are at most ``gap`` apart; the order of the parts doesn't matter.

    An incident (symbol, started_at, ended_at, times, max_score) keeps the distinct times of its alerts, so alerts that
    come again change nothing.
    """
    order = Window.partitionBy("symbol").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((time_us("started_at") - time_us(before) > interval_us(gap)).cast("int"), F.lit(1))
    numbered = parts.withColumn("_opens", opens).withColumn("_number", F.sum("_opens").over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("symbol", "_number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.array_distinct(F.flatten(F.collect_list("times"))).alias("times"), F.max("max_score").alias("max_score")).drop("_number")


def incident_part(alerts: DataFrame, gap: str = INCIDENT_GAP) -> DataFrame:
    """The incidents among some alerts. Alerts without a time have no part in any."""
    known = F.when(~F.isnan("anomaly_score"), F.col("anomaly_score"))
    windows = alerts.where("event_timestamp IS NOT NULL").groupBy("symbol", "event_timestamp").agg(F.max(known).alias("max_score"))
    at = F.col("event_timestamp")
    return merge_incidents(windows.select("symbol", at.alias("started_at"), at.alias("ended_at"), F.array(at).alias("times"),
                                          "max_score"), gap)


def read_incidents(state: DataFrame) -> DataFrame:
    """One row per incident, with the number of windows that raised it."""
    return state.select("symbol", "started_at", "ended_at", F.size("times").cast("bigint").alias("window_count"), "max_score")
