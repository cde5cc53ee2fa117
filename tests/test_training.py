"""Models learn a planted signal, reload to the same scores, and isolation finds spikes."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.helpers import EPOCH, at, records, tick_json
from tickscope.operators import features as feat, ingest, isolation, training as tr
from tickscope.plans import training as plans


def _trend_rows(spark, n=600, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        mean = rng.uniform(90, 110)
        price = mean + rng.gauss(0, 2)
        rows.append(("S" + str(i % 7), at(i * 30), price, mean, abs(rng.gauss(1, 0.2)), 0.0, int(price > mean)))
    return spark.createDataFrame(rows, "symbol string, event_timestamp timestamp, price double, ma_1min double, "
                                       "volatility_1min double, volume_change_pct double, label int")


def test_trend_model_learns_and_reloads(spark, tmp_path):
    rows = tr.split_rows(_trend_rows(spark))
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    fitted, model, n = tr.fit_trend_model(train, str(tmp_path / "m"))
    assert n == train.count() and 1 <= fitted.stages[-1].summary.totalIterations <= 20
    scored = tr.score_rows(model, test).join(test.select(*tr.KEY, "label"), tr.KEY)
    auc = tr.roc_auc(scored, "probability", "label").first()["auc"]
    assert auc > 0.9
    again = tr.score_rows(PipelineModel.load(str(tmp_path / "m")), test)
    a = {(r[0], r[1]): r["probability"] for r in tr.score_rows(model, test).collect()}
    b = {(r[0], r[1]): r["probability"] for r in again.collect()}
    assert a == b
    row = scored.first()
    assert math.isclose(row["probability"], 1 / (1 + math.exp(-row["raw_score"][1])), rel_tol=1e-9)
    assert row["raw_score"][0] == -row["raw_score"][1]
    assert row["prediction"] == (1.0 if row["probability"] > 0.5 else 0.0)


def test_forest_needs_both_labels(spark, tmp_path):
    rows = _trend_rows(spark).withColumn("volume", F.lit(1.0)).withColumn("label", F.lit(0))
    with pytest.raises(ValueError, match="one label"):
        tr.fit_anomaly_model(rows, str(tmp_path / "f"))


def test_forest_learns_planted_rule(spark, tmp_path):
    rows = _trend_rows(spark).withColumn("volume", F.lit(1.0))
    rows = rows.withColumn("label", (F.col("volatility_1min") > 1.1).cast("int"))
    fitted, model, _ = tr.fit_anomaly_model(rows, str(tmp_path / "f"))
    imp = fitted.stages[-1].featureImportances.toArray()
    assert math.isclose(sum(imp), 1.0) and imp.argmax() == 3


def test_split_and_placeholder_rates(spark):
    rows = spark.range(20000).select(F.lit("A").alias("symbol"),
                                     F.timestamp_seconds(F.col("id") * 30).alias("event_timestamp"))
    share = tr.split_rows(rows).agg(F.avg((F.col("split") == "test").cast("int"))).first()[0]
    assert abs(share - 0.2) < 0.02
    rate = tr.placeholder_labels(rows).agg(F.avg("label")).first()[0]
    assert abs(rate - 0.1) < 0.01
    again = tr.split_rows(rows.repartition(7)).filter("split = 'test'").count()
    assert again == tr.split_rows(rows).filter("split = 'test'").count()


def test_isolation_ranks_planted_spikes_high(spark):
    rng = random.Random(3)
    rows = [("A", at(i * 30), rng.gauss(100, 1), rng.gauss(1000, 10), 100.0, abs(rng.gauss(1, 0.1)), 0.0)
            for i in range(2000)]
    spikes = {5, 700, 1500}
    for i in spikes:
        s, t, p, v, m, vol, c = rows[i]
        rows[i] = (s, t, p * 3, v * 20, m, vol * 30, c)
    df = spark.createDataFrame(rows, "symbol string, event_timestamp timestamp, price double, volume double, "
                                     "ma_1min double, volatility_1min double, volume_change_pct double")
    scores = isolation.isolation_scores(df, tr.ANOMALY_INPUTS).toPandas().sort_values("isolation_score")
    top = set(scores.tail(3)["event_timestamp"])
    assert top == {at(i * 30) for i in spikes}
    assert scores["isolation_score"].between(0, 1).all()


@pytest.fixture(scope="module")
def dense_root(spark, tmp_path_factory):
    """Made-up ticks every three seconds, some far off: windows of both labels, over three days with gaps."""
    rng, values = random.Random(8), []
    for day in range(3):
        for k in range(500):
            price = 100 + rng.gauss(0, 0.5) + (60 if k % 40 == 19 else 0)
            values.append(tick_json("A", 86400 * day + 5400 + 3 * k, price, 1000.0 + k))
            values.append(tick_json("B", 86400 * day + 7000 + 3 * k, 50 + rng.gauss(0, 1), 10.0))
    root = tmp_path_factory.mktemp("dense")
    records(spark, values).write.parquet(str(root / "tick_records.parquet"))
    return str(root)


def test_training_job_records_both_models(spark, dense_root, tmp_path):
    table = str(tmp_path / "runs")
    rows = {r["run_name"]: r for r in plans.train_models(spark, dense_root, table).collect()}
    assert set(rows) == {plans.ANOMALY_RUN, plans.TREND_RUN} and rows[plans.TREND_RUN]["auc"] > 0.8
    runs = {r["run_name"]: r for r in spark.read.parquet(table).collect()}
    windows = feat.window_features(ingest.market_ticks(plans.tables.tick_records(spark, dense_root))).count()
    for name, row in rows.items():
        assert row["train_rows"] + row["test_rows"] == windows
        assert runs[name]["status"] == "FINISHED" and runs[name]["metrics"] == {"auc": row["auc"]}
        assert PipelineModel.load(runs[name]["artifact_uri"]).stages


def test_training_job_without_anomalies_or_ticks(spark, tmp_path):
    root, table = tmp_path / "calm", str(tmp_path / "runs")
    records(spark, [tick_json("A", 40 * k, 100.0 + k % 3) for k in range(200)]).write.parquet(str(root / "tick_records.parquet"))
    with pytest.raises(ValueError, match="one label"):
        plans.train_models(spark, str(root), table)
    runs = {r["run_name"]: (r["status"], r["metrics"]) for r in spark.read.parquet(table).collect()}
    assert runs[plans.ANOMALY_RUN] == ("FAILED", {}) and runs[plans.TREND_RUN][0] == "FINISHED"
    records(spark, []).write.parquet(str(tmp_path / "none" / "tick_records.parquet"))
    assert plans.train_models(spark, str(tmp_path / "none"), str(tmp_path / "no-runs")).collect() == []
    assert not (tmp_path / "no-runs").exists()


def test_daily_runs_know_only_the_past(spark, dense_root, tmp_path):
    table = str(tmp_path / "runs")
    found = plans.daily_retraining(spark, dense_root, table).orderBy("trained_at").collect()
    windows = feat.window_features(ingest.market_ticks(plans.tables.tick_records(spark, dense_root)))
    ends = [r["event_timestamp"] for r in feat.forward_labels(windows).collect()]
    import datetime as dt
    minute, day = dt.timedelta(minutes=1), dt.timedelta(days=1)
    want = []
    for k in range(-1, 5):
        run = EPOCH + dt.timedelta(days=k, hours=2)
        train, test = sum(t + minute <= run for t in ends), sum(run < t <= run + day for t in ends)
        if train and test:
            want.append((run, train, test))
    assert [tuple(r)[:3] for r in found] == want and len(want) == 3
    assert all(0 <= r["auc"] <= 1 for r in found)
    assert spark.read.parquet(table).where("status = 'FINISHED'").count() == 3


def test_daily_runs_share_the_cluster(spark, dense_root, tmp_path):
    table = f"{tmp_path}/runs"
    plans.daily_retraining(spark, dense_root, table)
    first, second = spark.read.parquet(table).orderBy("start_time").take(2)
    assert second["start_time"] < first["end_time"]
