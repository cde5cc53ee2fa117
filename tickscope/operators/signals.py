"""Rule-based signals scored on every feature window."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Momentum rule: beyond one percent from the mean is a move; confidence of a
# move is 75 plus twice the momentum, at most 95; no move has confidence 55.
MOMENTUM_MOVE_PCT = 1.0
MOMENTUM_BASE, MOMENTUM_SLOPE, MOMENTUM_CAP, NEUTRAL_CONFIDENCE = 75.0, 2.0, 95.0, 55.0
# Severity bands of |z|: above 5 is CRITICAL, above 3 WARNING, otherwise NORMAL.
CRITICAL_Z, WARNING_Z = 5.0, 3.0


def _usable(c):
    return c.isNotNull() & ~F.isnan(c)


def momentum_signal(features: DataFrame) -> DataFrame:
    """UP, DOWN or NEUTRAL from the close's percent distance to the window mean."""
    price, mean = F.col("price"), F.col("price_mean")
    ok = _usable(price) & _usable(mean) & (mean != 0)
    m = F.when(ok, (price - mean) / mean * F.lit(100.0))
    move_conf = F.least(F.lit(MOMENTUM_BASE) + F.lit(MOMENTUM_SLOPE) * F.abs(m), F.lit(MOMENTUM_CAP))
    signal = (F.when(m.isNull(), F.lit(None).cast("string"))
              .when(m > MOMENTUM_MOVE_PCT, F.lit("UP"))
              .when(m < -MOMENTUM_MOVE_PCT, F.lit("DOWN"))
              .otherwise(F.lit("NEUTRAL")))
    confidence = (F.when(m.isNull(), F.lit(None).cast("double"))
                  .when(F.abs(m) > MOMENTUM_MOVE_PCT, move_conf)
                  .otherwise(F.lit(NEUTRAL_CONFIDENCE)))
    return features.select("symbol", "window_start", "event_timestamp",
                           m.alias("momentum"), signal.alias("signal"), confidence.alias("confidence"))


def severity_band(features: DataFrame) -> DataFrame:
    """NORMAL, WARNING or CRITICAL by the close's z-score against the window."""
    price, mean, std = F.col("price"), F.col("price_mean"), F.col("price_stddev")
    ok = _usable(price) & _usable(mean) & _usable(std) & (std > 0)
    z = F.when(ok, (price - mean) / std).otherwise(F.lit(0.0))
    band = (F.when(F.abs(z) > CRITICAL_Z, F.lit("CRITICAL"))
            .when(F.abs(z) > WARNING_Z, F.lit("WARNING"))
            .otherwise(F.lit("NORMAL")))
    return features.select("symbol", "window_start", "event_timestamp", z.alias("z"), band.alias("band"))
