"""Run analytics on the recorded-runs case and exact statistics against brute force."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from tickscope.functions.stats import exact_quantiles, rank_sum_auc
from tickscope.operators import runs

RUN_SCHEMA = ("run_id string, experiment_id string, run_name string, status string, start_time bigint, "
              "end_time bigint, user_id string, params map<string,string>, metrics map<string,double>, "
              "artifact_uri string")


def _runs(spark):
    # Made-up run records mirroring three training runs of one experiment.
    rows = [("a" * 32, "1", None, "FAILED", 1000, 1000 + 283978, "u", {"model_type": "RandomForest"}, {}, "x"),
            ("b" * 32, "1", "Anomaly_Detection", "FINISHED", 400000, 400000 + 317674, "u",
             {"model_type": "RandomForest"}, {"auc": 0.481111}, "x"),
            ("c" * 32, "1", "Trend_Prediction", "FINISHED", 800000, 800000 + 224699, "u",
             {"model_type": "LogisticRegression"}, {"auc": 0.813113}, "x"),
            ("d" * 32, "9", None, "RUNNING", 900000, None, "u", {}, {}, "x")]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_summary(spark):
    s = runs.run_summary(_runs(spark).filter("status != 'RUNNING'")).first()
    assert s["run_count"] == 3 and math.isclose(s["avg_duration_s"], 275.450333, rel_tol=1e-6)
    assert s["best_auc"] == 0.813113 and s["experiment_count"] == 1


def test_history_defaults_and_order(spark):
    h = runs.run_history(_runs(spark)).orderBy("position").collect()
    assert [r["run_id"][0] for r in h] == ["d", "c", "b", "a"]
    assert h[0]["model_type"] == "Unknown" and h[0]["run_name"] == "Unnamed" and h[0]["duration_s"] is None
    assert h[1]["short_id"] == "c" * 8 and h[1]["auc"] == 0.813113
    exps = spark.createDataFrame([("1", "market")], "experiment_id string, name string")
    view = runs.run_view(_runs(spark), exps)
    assert sorted(r["position"] for r in view.collect()) == [2, 3, 4]


def test_best_models_and_progress(spark):
    extra = spark.createDataFrame([("e" * 32, "1", "x", "FINISHED", 500000, 600000, "u", {"model_type": "RandomForest"},
                                    {"auc": 0.481111}, "x")], RUN_SCHEMA)
    best = {r["run_id"][0]: r for r in runs.best_models(_runs(spark).unionByName(extra)).collect()}
    assert best["e"]["stage"] == "Production" and best["b"]["stage"] == "Staging" and best["e"]["version"] == 2
    prog = {r["run_id"][0]: r["seq"] for r in runs.auc_progress(_runs(spark).unionByName(extra)).collect()}
    assert prog == {"b": 1, "e": 2, "c": 1}


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c"]), round(rng.random(), 2)) for _ in range(301)]
    got = {r["g"]: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v",
                                              [("q1", 0.25), ("med", 0.5), ("q3", 0.75)]).collect()}
    for g in "abc":
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["run_count"] == len(vals)
        for name, p in (("q1", 25), ("med", 50), ("q3", 75)):
            assert math.isclose(got[g][name], np.percentile(vals, p), rel_tol=1e-12, abs_tol=1e-12)


def test_rank_sum_auc_matches_pairs(spark):
    rng = random.Random(9)
    rows = [(round(rng.random(), 1), rng.random() < 0.3) for _ in range(400)]
    df = spark.createDataFrame([(s, int(l)) for s, l in rows], "s double, label int")
    got = rank_sum_auc(df, "s", "label").first()
    pos = [s for s, l in rows if l]
    neg = [s for s, l in rows if not l]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert got["positives"] == len(pos) and got["negatives"] == len(neg)
    assert math.isclose(got["auc"], wins / (len(pos) * len(neg)), rel_tol=1e-12)
    one_class = rank_sum_auc(df.filter("label = 0"), "s", "label").first()
    assert one_class["auc"] is None and one_class["positives"] == 0
