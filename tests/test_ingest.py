"""Decoding, validation, de-duplication and quote flattening on hand-made records."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.helpers import EPOCH, at, iso, records, tick_json
from tickscope.functions.parsing import parse_iso_utc
from tickscope.operators import ingest


def test_parse_keeps_kinds_strict(spark):
    # Made-up messages covering each decoding rule.
    values = ['{"symbol":"A","price":3,"x":1}', '{bad', '{"symbol":"A","price":"12.5"}',
              '{"symbol":"A","price":NaN}', '{"symbol":7,"price":-1,"last_updated":1.5}', None, '[1]']
    rows = ingest.parse_ticks(records(spark, values)).orderBy("record_id").collect()
    assert rows[0]["price"] == 3.0 and rows[0]["symbol"] == "A"
    assert all(rows[1][c] is None for c in ("symbol", "price", "id"))
    assert rows[2]["price"] is None and rows[2]["symbol"] == "A"
    assert math.isnan(rows[3]["price"])
    assert rows[4]["symbol"] == "7" and rows[4]["price"] == -1.0 and rows[4]["last_updated"] is None
    assert rows[5]["symbol"] is None and rows[6]["symbol"] is None
    kept = ingest.drop_incomplete(ingest.parse_ticks(records(spark, values)))
    assert sorted(r["record_id"] for r in kept.collect()) == [0, 3, 4]


def test_event_time_forms(spark):
    texts = [("2026-02-03T05:52:48.852195", True), ("2026-02-03T05:52:48.852195Z", True),
             ("2026-02-03T05:52:48", True), ("2026-02-31T25:00:00", False), ("n/a", False), ("", False),
             ("2026-02-03 05:52:48", False), ("2026-02-03T05:52:48+01:00", False),
             ("2026-02-03T05:52:48.1234567", False)]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string").select("t", parse_iso_utc(F.col("t")).alias("p"))
    got = {r["t"]: r["p"] for r in df.collect()}
    for text, ok in texts:
        assert (got[text] is not None) == ok, text
    assert got["2026-02-03T05:52:48.852195"] == got["2026-02-03T05:52:48.852195Z"]


def test_validate_reasons_in_order(spark):
    # Made-up records, one per reject reason, plus a valid one.
    values = [tick_json("A", 0, 1.0), "{bad", "[1]", None, '{"price":1.0}', tick_json("A", 0, float("nan")),
              tick_json("A", 0, 0.0), tick_json("A", 0, -2.0), tick_json("A", 0, 1.0).replace(iso(0), "yesterday"),
              '{"symbol":"A","price":"1.0"}']
    got = {r["record_id"]: r["reject_reason"] for r in ingest.validate_ticks(records(spark, values)).collect()}
    assert got == {0: None, 1: "bad_json", 2: "bad_json", 3: "bad_json", 4: "missing_field", 5: "bad_price",
                   6: "bad_price", 7: "bad_price", 8: "bad_time", 9: "missing_field"}


def test_quarantine_splits_valid_and_rejected(spark, tmp_path):
    values = [tick_json("A", 0, 1.0), "{bad"]
    valid = ingest.quarantine_ticks(records(spark, values), str(tmp_path / "q"))
    assert [tuple(r) for r in valid.collect()] == [(0, values[0])]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "q")).collect()] == [(1, "bad_json", "{bad")]


def test_fields_of_another_kind_are_null(spark):
    # Made-up messages: each value has a kind that its field does not take, or a number in a text field.
    cases = [('{"symbol":true,"price":1}', None, 1.0), ('{"symbol":{"a":1},"price":1}', None, 1.0),
             ('{"symbol":[1],"price":1}', None, 1.0), ('{"symbol":"true","price":"NaN"}', "true", None),
             ('{"symbol":7.10,"price":1}', "7.10", 1.0), ('{"note":"\\"symbol\\":5","symbol" : 1e3,"price":1}', "1e3", 1.0),
             ('{"symbol":"007","price":"Infinity"}', "007", None), ('{"symbol":"{x}","price":2}', "{x}", 2.0)]
    rows = ingest.parse_ticks(records(spark, [c[0] for c in cases])).orderBy("record_id").collect()
    assert [(r["symbol"], r["price"]) for r in rows] == [c[1:] for c in cases]


def test_only_one_complete_object_counts(spark):
    # Made-up broken messages around a good one.
    good = tick_json("A", 0, 1.0)
    values = [good + " x", good + "," + good, good + "}", good.replace("test", "te\nst"), good[:-1], "", "null", " " + good + " "]
    got = {r["record_id"]: r["reject_reason"] for r in ingest.validate_ticks(records(spark, values)).collect()}
    assert got == {**dict.fromkeys(range(7), "bad_json"), 7: None}
    assert ingest.drop_incomplete(ingest.parse_ticks(records(spark, values))).count() == 1


def test_dedupe_keeps_first_arrival_and_null_keys(spark):
    values = [tick_json("A", 0, 1.0, last_updated=5), tick_json("A", 1, 2.0, last_updated=5),
              tick_json("a", 2, 3.0, last_updated=5), tick_json("A", 3, 4.0).replace('"last_updated": 3', '"last_updated": null'),
              tick_json("A", 3, 4.0).replace('"last_updated": 3', '"last_updated": null')]
    recs = records(spark, values)
    recs = recs.unionByName(recs.filter("record_id = 1"))
    out = ingest.dedupe_ticks(ingest.drop_incomplete(ingest.parse_ticks(recs)))
    assert sorted(r["record_id"] for r in out.collect()) == [0, 2, 3, 4]


def test_flatten_quotes_entries(spark):
    import datetime as dt
    # Made-up stored responses: good, mixed and broken bodies.
    bodies = [(1, '{"a":{"usd":1.5,"usd_24h_vol":2,"last_updated_at":7},"b":"oops","c":{"usd":null},"d":{},'
                  '"e":{"usd":"2"}}'),
              (2, None), (3, '{"status":{"error_code":429}}'), (4, '{"x"'), (5, '{"f":{"usd":1}} x'),
              (6, '{"g":"{\\"usd\\":5}","h":{"usd":"NaN","usd_market_cap":NaN}}')]
    polls = spark.createDataFrame([(p, "poller", dt.datetime(2026, 2, 3, 5, 52, 48, 852195), b) for p, b in bodies],
                                  "poll_id long, poller string, polled_at timestamp, body string")
    rows = {r["id"]: r for r in ingest.flatten_quotes(polls).collect()}
    assert set(rows) == {"a", "c", "e", "h"}
    assert rows["h"]["price"] is None and math.isnan(rows["h"]["market_cap"])
    assert rows["a"]["price"] == 1.5 and rows["a"]["volume"] == 2.0 and rows["a"]["last_updated"] == 7
    assert rows["a"]["symbol"] == "A" and rows["a"]["timestamp"] == "2026-02-03T05:52:48.852195"
    assert rows["c"]["price"] is None and rows["e"]["price"] is None
    assert rows["a"]["source"] == "quotefeed"


def test_responses_of_one_file_are_decoded_by_several_tasks(spark):
    # Made-up stored responses, all in one partition.
    polls = spark.range(40, numPartitions=1).select(
        F.col("id").alias("poll_id"), F.lit("poller").alias("poller"), F.timestamp_seconds("id").alias("polled_at"),
        F.lit('{"a":{"usd":1.5},"b":{"usd":2}}').alias("body"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = ingest.quote_records(polls).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r["record_id"] for r in rows}) == len(rows) == 80
    assert len({r["task"] for r in rows}) > 1


def test_messages_round_trip_with_explicit_nulls(spark):
    values = [tick_json("A", 0, 1.5, volume=None)]
    ticks = ingest.parse_ticks(records(spark, values)).drop("record_id", "broker_time")
    msg = ingest.tick_messages(ticks).first()["message"]
    assert '"volume":null' in msg
    back = spark.createDataFrame([(msg,)], "m string").select(
        F.from_json("m", ticks.schema).alias("t")).select("t.*").first()
    assert back["price"] == 1.5 and back["volume"] is None and back["timestamp"] == iso(0)
    assert EPOCH.year == 2024


def test_utc_text_ignores_session_zone(spark):
    from tickscope.functions.parsing import utc_iso_text
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2026-02-03T05:52:48.052195", "1969-12-31T23:59:59.999999", "2026-02-03T00:00:00"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        back = [r[0] for r in df.select(utc_iso_text(parse_iso_utc(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert back == ["2026-02-03T05:52:48.052195", "1969-12-31T23:59:59.999999", "2026-02-03T00:00:00.000000"]


def test_clocks_and_usd_copies(spark):
    rows = ingest.drop_incomplete(ingest.parse_ticks(records(spark, [tick_json("A", 5, 1.5, math.nan), tick_json("B", 6, 2.0, None)])))
    stamped = {clock: ingest.stamp_ticks(rows, clock).orderBy("record_id").collect() for clock in ("event", "broker", "ingest")}
    assert [r["event_timestamp"] for r in stamped["event"]] == [at(5), at(6)]
    assert all(r["event_timestamp"] == r["broker_time"] for r in stamped["broker"])
    assert all(r["event_timestamp"] == r["processed_timestamp"] for r in stamped["ingest"])
    a, b = ingest.usd_columns(rows).orderBy("record_id").collect()
    assert (a["price_usd"], a["market_cap_usd"]) == (1.5, 1.0) and math.isnan(a["volume_usd"]) and b["volume_usd"] is None


def test_published_messages_are_counted(spark, tmp_path):
    from tickscope.sources.topics import publish_batch
    rows = spark.createDataFrame([("a",), ("b",), ("b",)], "message string")
    assert publish_batch(rows, "message", str(tmp_path / "topic")) == 3
    assert sorted(r["value"] for r in spark.read.text(str(tmp_path / "topic")).collect()) == ["a", "b", "b"]
