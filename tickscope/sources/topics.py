"""Topic transport: read record streams and publish JSON messages.

A topic is read either from Kafka (``fmt="kafka"``; needs the Kafka connector
on the classpath) or from files holding the same records (Parquet, JSON or
text), which is how stored topic dumps and tests are served. Every reader
declares its schema up front; nothing is inferred from the data.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

log = logging.getLogger(__name__)

# A message as a broker delivers it.
BROKER_MESSAGE = T.StructType([
    T.StructField("value", T.BinaryType()), T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())])


def _kafka_reader(spark: SparkSession, servers: str, topic: str, starting: str, options: dict | None):
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "false"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return kafka_records(reader.load())


def kafka_records(messages: DataFrame) -> DataFrame:
    """Kafka's columns as topic records.

    ``record_id`` grows with broker time; partition and offset tell records of one
    millisecond apart, up to 65,536 of a partition.
    """
    record_id = (F.unix_millis("timestamp") * F.lit(1 << 22) + F.pmod("partition", F.lit(64)) * F.lit(1 << 16)
                 + F.pmod("offset", F.lit(1 << 16))).cast("bigint")
    return messages.select(
        record_id.alias("record_id"), "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("value"))


def broker_records(messages: DataFrame) -> DataFrame:
    """Broker messages as topic records for jobs that run on arrival time.

    ``record_id`` orders messages by partition and offset, so together with the broker's time every message has its own
    place, however many arrive in one millisecond. It doesn't order messages by itself, as that of ``kafka_records`` does.
    """
    place = F.col("kafka_partition").cast("bigint") * F.lit(1 << 47) + F.col("kafka_offset")
    return kafka_records(messages).withColumn("record_id", place)


def replay_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  file_glob: str | None = None, options: dict | None = None) -> DataFrame:
    """Stream a topic from its earliest record, undecoded.

    For Kafka, ``path`` is ``"servers/topic"``; reading starts at the earliest
    offset and goes on past offsets lost to retention. For files, every file
    already present and every file added later is read once, with the given
    schema.
    """
    if fmt == "kafka":
        servers, topic = path.split("/", 1)
        return _kafka_reader(spark, servers, topic, "earliest", options)
    reader = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def _first_start(spark: SparkSession, checkpoint: str, now: dt.datetime) -> dt.datetime:
    """The time stored when this checkpoint was first used; stores ``now`` if there is none."""
    place = f"{checkpoint.rstrip('/')}-first-start"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place + "/_SUCCESS")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        spark.createDataFrame([(now.isoformat(),)], "value string").coalesce(1).write.mode("overwrite").text(place)
    return dt.datetime.fromisoformat(spark.read.text(place).first()["value"])


def tail_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                file_glob: str | None = None, since: dt.datetime | None = None,
                options: dict | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream only records that arrive after the stream first starts.

    Kafka starts at the latest offsets. For files, only files written after
    ``since`` (default: now) are read, by their modification time. With the
    query's ``checkpoint`` folder, the first start's time is kept beside it, so a
    restart also reads what arrived while the query was stopped.
    """
    if fmt == "kafka":
        servers, topic = path.split("/", 1)
        return _kafka_reader(spark, servers, topic, "latest", options)
    since = since or dt.datetime.now(dt.timezone.utc)
    if checkpoint:
        since = _first_start(spark, checkpoint, since)
    stream = replay_stream(spark, path, schema, fmt, file_glob, options)
    fresh = stream.filter(F.col("_metadata.file_modification_time") > F.lit(since))
    return fresh.select(*schema.fieldNames())


def publish_batch(df: DataFrame, value_col: str, sink: str, fmt: str = "text",
                  options: dict | None = None) -> int:
    """Publish ``value_col`` of every row as one message; return how many were sent.

    The count is an observed metric of the same write, so the rows are
    produced once. ``fmt="kafka"`` writes to the topic named in ``options``.
    """
    obs = Observation("published")
    counted = df.observe(obs, F.count(F.lit(1)).alias("messages"))
    writer = counted.select(F.col(value_col).cast("string").alias("value")).write
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("errorifexists").format(fmt).save(sink)
    sent = int(obs.get["messages"])
    log.info("published %d messages to %s", sent, sink)
    return sent


def refuse_new_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    """A new checkpoint on an output already written by another would silently skip batches."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out_log = jvm.org.apache.hadoop.fs.Path(path + "/_spark_metadata")
    ck_log = jvm.org.apache.hadoop.fs.Path(checkpoint + "/offsets")
    if out_log.getFileSystem(conf).exists(out_log) and not ck_log.getFileSystem(conf).exists(ck_log):
        raise RuntimeError(f"output {path} was written under another checkpoint; "
                           f"refusing to start it again from the new checkpoint {checkpoint}")


def write_topic_stream(df: DataFrame, sink: str, checkpoint: str, fmt: str = "text",
                       options: dict | None = None, trigger: dict | None = None):
    """Start a streaming query sending each row's ``value`` to a topic.

    Kafka delivery is at least once; the file sink is exactly once per
    checkpoint, and refuses a new checkpoint on an output written under another.
    """
    if fmt != "kafka":
        refuse_new_checkpoint(df.sparkSession, sink, checkpoint)
    writer = (df.select(F.col("value").cast("string").alias("value")).writeStream
              .format(fmt).outputMode("append").option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if trigger:
        writer = writer.trigger(**trigger)
    if fmt == "kafka":
        return writer.start()
    return writer.start(sink)
