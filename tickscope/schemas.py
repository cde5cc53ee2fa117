"""Schemas of the records and rows the jobs exchange."""

from pyspark.sql import types as T

# A delivered record of the raw tick topic, as stored by the topic reader.
TICK_RECORD = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A delivered record of the alert topic.
ALERT_RECORD = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The nine fields of one JSON tick message.
TICK_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("price_change_24h", T.DoubleType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
])
TICK_COLUMNS = [f.name for f in TICK_FIELDS.fields]

# Fields of one JSON alert message. event_timestamp stays text until parsed.
ALERT_FIELDS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_price_anomaly", T.BooleanType()),
    T.StructField("is_volume_anomaly", T.BooleanType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("event_type", T.StringType()),
])

# A stored quote-service response.
QUOTE_POLL = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("poller", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# One coin entry of a stored quote-service response.
QUOTE_ENTRY = T.StructType([
    T.StructField("usd", T.DoubleType()),
    T.StructField("usd_market_cap", T.DoubleType()),
    T.StructField("usd_24h_vol", T.DoubleType()),
    T.StructField("usd_24h_change", T.DoubleType()),
    T.StructField("last_updated_at", T.LongType()),
])

# Columns of one sliding-window feature row.
FEATURE_COLUMNS = ["symbol", "window_start", "event_timestamp", "price_mean", "price_stddev",
                   "price", "volume", "volume_change_pct", "tick_count"]

ALERT_COLUMNS = ["symbol", "price", "anomaly_score", "is_price_anomaly", "is_volume_anomaly",
                 "event_timestamp", "event_type"]

# A training-run record in the run table.
RUN_RECORD = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_id", T.StringType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("artifact_uri", T.StringType()),
])
