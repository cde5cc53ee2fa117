"""Market report queries over the tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import ingest, market as mk
from tickscope.sources import tables


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.market_ticks(tables.tick_records(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the latest known value of each measure."""
    return mk.latest_snapshot(_ticks(spark, root))


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row market summary."""
    return mk.market_summary(_ticks(spark, root))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Top gainer and loser by latest 24-hour change."""
    return mk.top_movers(mk.latest_snapshot(_ticks(spark, root)))


def volume_share(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's share of total latest volume."""
    return mk.volume_share(mk.latest_snapshot(_ticks(spark, root)))


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct symbols in order, the first two marked as default."""
    return mk.list_symbols(_ticks(spark, root))


def symbol_detail(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, its last tick's price and change, and its tick count."""
    return mk.symbol_detail(_ticks(spark, root))


def symbol_series(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    """Every tick of the chosen (by default the two default) symbols."""
    return mk.symbol_series(_ticks(spark, root), symbols)


def rebase_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices rebased to each symbol's first price."""
    return mk.rebase_prices(_ticks(spark, root))


def sparklines(spark: SparkSession, root: str) -> DataFrame:
    """Last 60 prices and volumes per symbol."""
    return mk.sparklines(_ticks(spark, root))


def tick_history(spark: SparkSession, root: str) -> DataFrame:
    """All ticks in time order with their position."""
    return mk.tick_history(_ticks(spark, root))


def change_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot ranked by 24-hour change."""
    return mk.change_ranking(mk.latest_snapshot(_ticks(spark, root)))


def recent_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The last ten tick messages in arrival order."""
    return mk.recent_ticks(ingest.parse_ticks(tables.tick_records(spark, root)))


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Latest values beside the recent trends, per symbol."""
    return mk.market_overview(_ticks(spark, root))


def ohlc_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open, high, low and close per symbol."""
    return mk.ohlc_candles(_ticks(spark, root))


def coin_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the hourly returns of every two symbols move together."""
    return mk.coin_correlations(ingest.valid_ticks(tables.tick_records(spark, root)))


def market_history(spark: SparkSession, root: str) -> DataFrame:
    """The market summary as it stood at the end of every hour."""
    return mk.market_history(_ticks(spark, root))
