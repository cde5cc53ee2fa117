"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickscope.schemas import TICK_RECORD

EPOCH = dt.datetime(2024, 1, 1)


def iso(seconds: float) -> str:
    return (EPOCH + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%f")


def tick_json(symbol, seconds, price, volume=1.0, change=0.0, last_updated=None, **extra) -> str:
    body = {"id": str(symbol).lower(), "symbol": symbol, "price": price, "market_cap": 1.0, "volume": volume,
            "price_change_24h": change, "last_updated": last_updated if last_updated is not None else int(seconds),
            "timestamp": iso(seconds), "source": "test"}
    body.update(extra)
    return json.dumps(body)


def records(spark, values):
    """Tick records from JSON texts; record_id follows list order."""
    rows = [(i, "quotes.raw", 0, i, EPOCH, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TICK_RECORD)


def ticks(spark, rows):
    """Market ticks from (symbol, seconds, price, volume[, change]) tuples, record_id in list order."""
    values = [tick_json(r[0], r[1], r[2], r[3] if len(r) > 3 else 1.0, r[4] if len(r) > 4 else 0.0) for r in rows]
    from tickscope.operators import ingest
    return ingest.market_ticks(records(spark, values))


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def by(df, *cols):
    return [r.asDict() for r in df.orderBy(*cols).collect()]


def lit_ts(seconds: float):
    return F.lit(at(seconds))
