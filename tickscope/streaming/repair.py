"""Correcting a streamed feature layer once late ticks are known."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, functions as F

from tickscope.operators import features as feat
from tickscope.schemas import FEATURE_COLUMNS
from tickscope.session import fresh_dir
from tickscope.sources.lake import from_folder_text, lake_parts, read_files, to_folder_text
from tickscope.sources.revisions import plain_path, revise


def repair_features(ticks: DataFrame, layer: str, size: str = feat.WINDOW_SIZE, slide: str = feat.WINDOW_SLIDE) -> DataFrame:
    """Recompute the windows of a streamed layer that lack ticks; all other windows stay as they are.

    A stream emits a window once, when the watermark passes its end; ticks that come later are missing from it, or the
    window from the layer. Windows are compared by their number of ticks, up to the greatest event time: later ones are
    still open. Files that hold a wrong window are replaced by a revision of the layer, so the stream may go on.

    Returns the corrected windows with ``streamed_tick_count``, the ticks that the layer had counted (0: no window). A
    second repair finds nothing to correct.
    """
    spark = ticks.sparkSession
    closed = F.col("event_timestamp") <= F.col("_newest")
    newest = ticks.agg(F.max("event_timestamp").alias("_newest"))
    full = feat.window_features(ticks, size, slide)
    keys = ["symbol", "window_start"]
    streamed = [part.select(*keys, F.col("tick_count").alias("streamed_tick_count"), F.col("_metadata.file_path").alias("file"))
                for part in lake_parts(spark, layer, schema=full.schema)]
    known = from_folder_text(functools.reduce(DataFrame.unionByName, streamed), ["symbol"])
    wrong = full.join(known, keys, "left").where(
        F.col("streamed_tick_count").isNull() | (F.col("streamed_tick_count") < F.col("tick_count")))
    path = fresh_dir(spark, "repaired-windows")
    wrong.crossJoin(F.broadcast(newest)).where(closed).drop("_newest").write.parquet(path)
    corrected = spark.read.parquet(path)

    if not corrected.isEmpty():
        files = {plain_path(r["file"]) for r in corrected.select("file").where("file IS NOT NULL").distinct().collect()}
        rows = corrected.select(*FEATURE_COLUMNS)
        for part in read_files(spark, layer, files):
            kept = from_folder_text(part, ["symbol"]).select(*FEATURE_COLUMNS).join(corrected.select(*keys), keys, "left_anti")
            rows = rows.unionByName(kept)
        revise(to_folder_text(rows.repartition("symbol"), ["symbol"]), layer, ["symbol"], sorted(files))
    return corrected.select(*keys, "event_timestamp", F.coalesce("streamed_tick_count", F.lit(0)).alias("streamed_tick_count"),
                            "tick_count", "price_mean", "price_stddev", "price", "volume")
