"""Lake layers and inventory agree with the rows they were written from."""

from __future__ import annotations
from tickscope.operators import ingest
from tickscope.plans import streams
from tickscope.sources import tables
from tickscope.sources.lake import read_lake, write_layer


def test_inventory_counts_clean_rows(spark, sf0001):
    inv = {r["symbol"]: r for r in streams.lake_inventory(spark, sf0001).collect()}
    clean = ingest.clean_ticks(tables.tick_records(spark, sf0001)).groupBy("symbol").count().collect()
    assert {r["symbol"]: r["count"] for r in clean} == {s: r["row_count"] for s, r in inv.items()}
    assert all(r["file_count"] > 0 and r["bytes"] > 0 for r in inv.values())


def test_folder_names_keep_every_symbol(spark, tmp_path):
    symbols = ["", "A ", "007", "\u0001", "\u0001\u0001", "\n", "\u0001\n", "a\n", "a/b=c", None]
    rows = spark.createDataFrame([(s, i) for i, s in enumerate(symbols)], "symbol string, n int")
    write_layer(rows, str(tmp_path / "layer"), ["symbol"])
    back = read_lake(spark, str(tmp_path / "layer"))
    assert {r["n"]: r["symbol"] for r in back.collect()} == dict(enumerate(symbols))
    assert [r["n"] for r in back.filter("symbol = ''").collect()] == [0]
