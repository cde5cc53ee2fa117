"""From raw topic records and stored quote responses to clean ticks.

Decoding, cleaning, stamping and validation are row-local projections and
filters: they never shuffle and work unchanged on streaming frames. Only
de-duplication shuffles, on the full (symbol, last_updated) key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickscope.functions.parsing import decode_json, is_finite, parse_iso_utc, utc_iso_text
from tickscope.schemas import QUOTE_ENTRY, TICK_COLUMNS, TICK_FIELDS

RECORD_KEYS = ["record_id", "broker_time"]

# The source name given to ticks flattened from stored quote-service responses.
QUOTE_SOURCE = "quotefeed"


def parse_ticks(records: DataFrame) -> DataFrame:
    """Decode each record's JSON ``value`` into the nine tick fields.

    One row per record, redeliveries included. Fields of the wrong JSON kind are
    null; a value that is not a complete object gives nine nulls.
    """
    return decode_json(records.select(*RECORD_KEYS, "value"), TICK_FIELDS).select(*RECORD_KEYS, *TICK_COLUMNS)


def drop_incomplete(ticks: DataFrame) -> DataFrame:
    """Keep ticks with both a symbol and a price; NaN, zero and negative prices stay."""
    return ticks.filter(F.col("symbol").isNotNull() & F.col("price").isNotNull())


def event_time(ticks: DataFrame, text_col: str = "timestamp") -> DataFrame:
    """Add ``event_timestamp`` parsed from the ISO-8601 poll time (null when junk)."""
    return ticks.withColumn("event_timestamp", parse_iso_utc(F.col(text_col)))


def stamp_ticks(ticks: DataFrame, clock: str = "event") -> DataFrame:
    """Add event and processing times.

    ``clock="event"`` takes event time from the payload, ``clock="broker"`` from
    the time at which the broker received the record; ``clock="ingest"`` sets it
    to the processing time, as a pure arrival-time pipeline would.
    """
    processed = F.current_timestamp()
    if clock == "event":
        stamped = event_time(ticks)
    elif clock == "broker":
        stamped = ticks.withColumn("event_timestamp", F.col("broker_time"))
    elif clock == "ingest":
        stamped = ticks.withColumn("event_timestamp", processed)
    else:
        raise ValueError(f"clock must be 'event', 'broker' or 'ingest', not {clock!r}")
    return stamped.withColumn("processed_timestamp", processed)


def usd_columns(ticks: DataFrame) -> DataFrame:
    """Copy price, volume and market cap to their ``*_usd`` columns unchanged."""
    return ticks.withColumns({
        "price_usd": F.col("price"),
        "volume_usd": F.col("volume"),
        "market_cap_usd": F.col("market_cap"),
    })


def clean_ticks(records: DataFrame, clock: str = "event") -> DataFrame:
    """The clean layer: parsed, complete, stamped ticks with USD copies."""
    return usd_columns(stamp_ticks(drop_incomplete(parse_ticks(records)), clock))


def market_ticks(records: DataFrame) -> DataFrame:
    """Complete ticks with a parseable event time: the input of every market query."""
    ticks = event_time(drop_incomplete(parse_ticks(records)))
    return ticks.filter(F.col("event_timestamp").isNotNull())


def reject_reason() -> Column:
    """The first reason to reject a decoded record, null for a valid one."""
    price = F.col("price")
    return (F.when(~F.col("is_object"), F.lit("bad_json"))
            .when(F.col("symbol").isNull() | price.isNull(), F.lit("missing_field"))
            .when(~is_finite(price) | (price <= 0), F.lit("bad_price"))
            .when(parse_iso_utc(F.col("timestamp")).isNull(), F.lit("bad_time")))


def validate_ticks(records: DataFrame) -> DataFrame:
    """Tag every record with its first reject reason, or none when it is valid; ``value`` is carried along.

    Reasons are tested in order: bad_json, missing_field, bad_price (NaN,
    infinite, zero or negative), bad_time.
    """
    tagged = decode_json(records.select("record_id", "value"), TICK_FIELDS).withColumn("reject_reason", reject_reason())
    return tagged.select("record_id", F.col("reject_reason").isNull().alias("is_valid"), "reject_reason", "value")


def valid_ticks(records: DataFrame) -> DataFrame:
    """The decoded ticks that ``validate_ticks`` finds valid, with their event time."""
    decoded = decode_json(records.select(*RECORD_KEYS, "value"), TICK_FIELDS)
    return event_time(decoded.where(reject_reason().isNull()).select(*RECORD_KEYS, *TICK_COLUMNS))


def quarantine_ticks(records: DataFrame, path: str) -> DataFrame:
    """Write the rejected records with reason and raw value to ``path``; return the valid ones as they came."""
    tagged = validate_ticks(records)
    tagged.filter(~F.col("is_valid")).drop("is_valid").write.mode("errorifexists").parquet(path)
    return tagged.filter("is_valid").select("record_id", "value")


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """One tick per (symbol, last_updated), the lowest record_id; null keys pass.

    Shuffles on the full (symbol, last_updated) key, so even the busiest symbol
    spreads over many tasks; identical redeliveries collapse to one row. Rows
    without last_updated are spread by record_id and all kept.
    """
    keyless = F.when(F.col("last_updated").isNull(), F.col("record_id"))
    first = Window.partitionBy("symbol", "last_updated", keyless).orderBy("record_id")
    return (ticks.withColumn("_rank", F.row_number().over(first))
            .filter(F.col("last_updated").isNull() | (F.col("_rank") == 1)).drop("_rank"))


# A key and its string value in JSON text. No field of a quote is a string.
_STRING_VALUE = r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"\s*:\s*)"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def flatten_quotes(polls: DataFrame, source: str = QUOTE_SOURCE) -> DataFrame:
    """One tick per coin entry of a stored response that is an object with ``usd``.

    The body is read as a map from coin id to raw entry text, so one malformed
    entry never hides the others. Entries that are strings, empty objects or
    objects without ``usd`` give no row; a null ``usd`` is kept.
    """
    return quote_entries(polls, source).drop("polled_at", "entry")


def quote_entries(polls: DataFrame, source: str = QUOTE_SOURCE) -> DataFrame:
    """The rows of ``flatten_quotes`` with ``polled_at`` and ``entry``, the place of the coin in its response."""
    body = F.regexp_replace("body", _STRING_VALUE, "$1false")
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), "array<map<string,string>>",
                       {"allowNonNumericNumbers": "true"})
    whole = polls.select("poll_id", "polled_at", F.explode(F.array(pair)).alias("pair")).filter(F.size("pair") == 2)
    entries = whole.select("poll_id", "polled_at", F.posexplode(F.get("pair", F.lit(0))).alias("entry", "id", "quote"))
    entries = entries.filter(F.array_contains(F.json_object_keys(F.col("quote")), "usd"))
    quote = F.from_json("quote", QUOTE_ENTRY, {"allowNonNumericNumbers": "true"})
    return entries.select(
        "poll_id",
        F.col("id"),
        F.upper(F.col("id")).alias("symbol"),
        quote["usd"].alias("price"),
        quote["usd_market_cap"].alias("market_cap"),
        quote["usd_24h_vol"].alias("volume"),
        quote["usd_24h_change"].alias("price_change_24h"),
        quote["last_updated_at"].alias("last_updated"),
        utc_iso_text(F.col("polled_at")).alias("timestamp"),
        F.lit(source).alias("source"),
        "polled_at", "entry",
    )


def quote_records(polls: DataFrame, topic: str = "quotes.raw") -> DataFrame:
    """Every coin entry as a record of the tick topic, its value one JSON message.

    Records are numbered by poll and place in the response, so ticks of one time keep that order. The responses are
    dealt over the cluster first: many fit in a file that one task reads, and each takes long to decode.
    """
    messages = tick_messages(quote_entries(polls.repartition("poll_id")))
    number = F.col("poll_id") * F.lit(1 << 20) + F.col("entry")
    return messages.select(number.alias("record_id"), F.lit(topic).alias("topic"), F.lit(0).alias("kafka_partition"),
                           number.alias("kafka_offset"), F.col("polled_at").alias("broker_time"), F.col("message").alias("value"))


def tick_messages(ticks: DataFrame) -> DataFrame:
    """Add ``message``: the nine tick fields as JSON with explicit nulls."""
    payload = F.struct(*[F.col(c) for c in TICK_COLUMNS])
    return ticks.withColumn("message", F.to_json(payload, {"ignoreNullFields": "false"}))
