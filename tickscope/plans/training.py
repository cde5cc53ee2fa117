"""Training-set, model and evaluation queries over the tick topic.

Feature windows are computed once per query and written to the work folder
before any model sees them, so fitting (which passes over the data many
times) never recomputes the window aggregate, and a lost executor costs a
re-read, not a re-aggregation.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickscope.operators import features as feat, ingest, isolation, training as tr
from tickscope.session import fresh_dir, work_root
from tickscope.sources import tables

log = logging.getLogger(__name__)

ANOMALY_RUN, TREND_RUN, FORECAST_RUN = "Anomaly_Detection", "Trend_Prediction", "Daily_Forecast"
FOREST_TYPE, REGRESSION_TYPE = "RandomForest", "LogisticRegression"
FITS_AT_ONCE = 4


def _features(spark: SparkSession, root: str) -> DataFrame:
    return feat.window_features(ingest.market_ticks(tables.tick_records(spark, root)))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the work root and read it back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def anomaly_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly-model rows: window measures and the anomaly flag as label."""
    return tr.anomaly_training_set(feat.flag_anomalies(feat.price_zscore(_features(spark, root))))


def trend_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Trend-model rows: window measures and whether the close is above the mean."""
    return tr.trend_training_set(_features(spark, root))


def placeholder_labels(spark: SparkSession, root: str) -> DataFrame:
    """About 10% of windows marked at random, for training without real flags."""
    return tr.placeholder_labels(_features(spark, root))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trend rows split 80/20 into train and test."""
    return tr.split_rows(trend_training_set(spark, root)).select("symbol", "event_timestamp", "split")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly rows with their five inputs packed into one array."""
    return tr.assemble_features(anomaly_training_set(spark, root))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """Trend inputs divided by their sample deviations."""
    return tr.scale_features(trend_training_set(spark, root))


def capped_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 feature rows in time order."""
    return tr.capped_training_rows(_features(spark, root))


def forward_labels(spark: SparkSession, root: str) -> DataFrame:
    """Windows labelled by whether the next minute's window closes higher."""
    return feat.forward_labels(_features(spark, root))


def _model_path(spark: SparkSession, name: str) -> str:
    return fresh_dir(spark, "models") + "/" + name


def fit_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the 20-tree anomaly forest; one row describing the fit."""
    rows = materialize(anomaly_training_set(spark, root), "anomaly-rows")
    train = tr.split_rows(rows).filter(F.col("split") == "train")
    path = _model_path(spark, "anomaly_forest")
    fitted, _, n = tr.fit_anomaly_model(train, path)
    forest = fitted.stages[-1]
    log.info("anomaly forest saved to %s", path)
    imp = [float(v) for v in forest.featureImportances.toArray()]
    return spark.createDataFrame(
        [(forest.getNumTrees, forest.getOrDefault("maxDepth"), n, imp)],
        "num_trees int, max_depth int, train_rows bigint, feature_importances array<double>")


def fit_trend_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the trend regression; one row with iterations and coefficients."""
    rows = materialize(trend_training_set(spark, root), "trend-rows")
    path = _model_path(spark, "trend_regression")
    fitted, _, _ = tr.fit_trend_model(tr.split_rows(rows).filter(F.col("split") == "train"), path)
    reg = fitted.stages[-1]
    log.info("trend regression saved to %s", path)
    return spark.createDataFrame(
        [(int(reg.summary.totalIterations), [float(c) for c in reg.coefficients], float(reg.intercept))],
        "iterations int, coefficients array<double>, intercept double")


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every trend row scored by a freshly fitted (and reloaded) trend model."""
    rows = materialize(trend_training_set(spark, root), "trend-rows")
    path = _model_path(spark, "trend_regression")
    _, model, _ = tr.fit_trend_model(tr.split_rows(rows).filter(F.col("split") == "train"), path)
    return tr.score_rows(model, rows)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of 1-minute volatility as an anomaly score."""
    return tr.roc_auc(anomaly_training_set(spark, root))


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """AUC from Spark's evaluator with its default 1,000-bin curve."""
    return tr.roc_auc_binned(materialize(anomaly_training_set(spark, root), "anomaly-rows"))


def fit_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    """Forecast next-minute rises with a split by time; train/test sizes and test AUC."""
    features = materialize(_features(spark, root), "features")
    rows = materialize(tr.forward_training_rows(feat.forward_labels(features), tr.trend_training_set(features)),
                       "forecast-rows")
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    _, model, n_train = tr.fit_trend_model(train, _model_path(spark, "forecast_regression"))
    scored = tr.score_rows(model, test, keep=["label"])
    auc = tr.roc_auc(scored, "probability", "label").select("auc")
    n_test = test.count()
    return auc.select(F.lit(n_train).cast("bigint").alias("train_rows"),
                      F.lit(n_test).cast("bigint").alias("test_rows"), "auc")


def isolation_scores(spark: SparkSession, root: str) -> DataFrame:
    """Isolation-forest score of every feature window from its five inputs."""
    rows = materialize(anomaly_training_set(spark, root), "anomaly-rows")
    return isolation.isolation_scores(rows, tr.ANOMALY_INPUTS)


def _now_ms() -> int:
    return int(time.time() * 1000)


def record_run(spark: SparkSession, table: str, run_name: str, model_type: str, auc: float | None,
               artifact_uri: str, start_ms: int, status: str = "FINISHED",
               experiment_id: str = "0", end_ms: int | None = None) -> DataFrame:
    """Append one run record to the run table at ``table``; returns that record. A run without ``end_ms`` ends now."""
    end_ms = max(end_ms or _now_ms(), start_ms + 1)
    metrics = {"auc": float(auc)} if auc is not None else {}
    row = (uuid.uuid4().hex, experiment_id, run_name, status, start_ms, end_ms, "tickscope",
           {"model_type": model_type}, metrics, artifact_uri)
    rec = spark.createDataFrame([row], "run_id string, experiment_id string, run_name string, status string, "
                                       "start_time bigint, end_time bigint, user_id string, "
                                       "params map<string,string>, metrics map<string,double>, "
                                       "artifact_uri string")
    rec.write.mode("append").parquet(table)
    return rec


def _test_auc(model: PipelineModel, test: DataFrame) -> float | None:
    scored = tr.score_rows(model, test, keep=["label"])
    return tr.roc_auc(scored, "probability", "label").first()["auc"]


def record_trend_run(spark: SparkSession, root: str) -> DataFrame:
    """Fit the trend model, measure its held-out AUC, save it and append its run."""
    start = _now_ms()
    rows = tr.split_rows(materialize(trend_training_set(spark, root), "trend-rows"))
    path = _model_path(spark, "trend_regression")
    _, model, _ = tr.fit_trend_model(rows.filter(F.col("split") == "train"), path)
    auc = _test_auc(model, rows.filter(F.col("split") == "test"))
    table = fresh_dir(spark, "run-table")
    rec = record_run(spark, table, TREND_RUN, REGRESSION_TYPE, auc, path, start)
    return rec.select("run_id", "run_name", "status", "start_time", "end_time", "params", "metrics",
                      "artifact_uri")


def train_models(spark: SparkSession, root: str, run_table: str | None = None) -> DataFrame:
    """The training job: both models fitted, evaluated, saved and recorded.

    Feature windows are read once and written to the work folder. Empty input
    records nothing and returns no rows. A failing fit records a FAILED run
    and raises.
    """
    schema = "run_name string, model_type string, train_rows bigint, test_rows bigint, auc double"
    features = materialize(_features(spark, root), "features")
    if features.isEmpty():
        return spark.createDataFrame([], schema)
    table = run_table or f"{work_root(spark)}/runs"
    results = []
    jobs = [
        (ANOMALY_RUN, FOREST_TYPE,
         tr.anomaly_training_set(feat.flag_anomalies(feat.price_zscore(features))), tr.fit_anomaly_model),
        (TREND_RUN, REGRESSION_TYPE, tr.trend_training_set(features), tr.fit_trend_model),
    ]
    failures = []
    for run_name, model_type, rows, fit in jobs:
        start = _now_ms()
        split = tr.split_rows(rows)
        train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
        path = _model_path(spark, run_name.lower())
        try:
            _, model, n_train = fit(train, path)
            auc = _test_auc(model, test)
        except Exception as error:
            record_run(spark, table, run_name, model_type, None, "", start, status="FAILED")
            failures.append(error)
            continue
        record_run(spark, table, run_name, model_type, auc, path, start)
        results.append((run_name, model_type, n_train, test.count(), auc))
    if failures:
        raise failures[0]
    return spark.createDataFrame(results, schema)


def daily_retraining(spark: SparkSession, root: str, run_table: str | None = None, at_once: int = FITS_AT_ONCE) -> DataFrame:
    """The forecast model refitted at 02:00 UTC of every day, and tested on the day after.

    Each run trains on all windows whose label is known by then, scaled by their own deviations. The rows are stored
    once; a run reads the part that it needs. Runs don't depend on each other, so ``at_once`` of them share the cluster. A
    run whose training rows hold one label fits nothing; every fitted model is saved and recorded. Returns (trained_at, train_rows, test_rows, auc), with a null ``auc`` where either side holds
    one label.
    """
    features = materialize(_features(spark, root), "features")
    rows = materialize(tr.with_daily_runs(tr.forecast_rows(feat.forward_labels(features), tr.trend_training_set(features))),
                       "forecast-rows")
    # A few rows for each day and label.
    counts = rows.groupBy("known_from", "tested_by", "label").agg(F.count(F.lit(1)).alias("n")).collect()
    table = run_table or f"{work_root(spark)}/runs"
    days = []
    for run in sorted({c["known_from"] for c in counts} | {c["tested_by"] for c in counts}):
        train, test = [c for c in counts if c["known_from"] <= run], [c for c in counts if c["tested_by"] == run]
        if train and test:
            days.append((run, train, test))

    def fit(day) -> tuple[float | None, str, int, int] | None:
        run, train, test = day
        if len({c["label"] for c in train}) < 2:
            return None
        start, path = _now_ms(), _model_path(spark, "daily_forecast")
        _, model, _ = tr.fit_trend_model(rows.where(F.col("known_from") <= run), path)
        auc = _test_auc(model, rows.where(F.col("tested_by") == run)) if len({c["label"] for c in test}) == 2 else None
        return auc, path, start, _now_ms()

    results = []
    with ThreadPool(at_once) as pool:
        for (run, train, test), fitted in zip(days, pool.imap(inheritable_thread_target(spark)(fit), days)):
            auc = None
            if fitted:      # recorded here, one after the other, because they all append to one table
                auc, path, start, end = fitted
                record_run(spark, table, FORECAST_RUN, REGRESSION_TYPE, auc, path, start, end_ms=end)
            at = dt.datetime(1970, 1, 1, tr.RETRAIN_HOUR, tzinfo=dt.timezone.utc) + dt.timedelta(days=run)
            results.append((at, sum(c["n"] for c in train), sum(c["n"] for c in test), auc))
    return spark.createDataFrame(results, "trained_at timestamp, train_rows bigint, test_rows bigint, auc double")
