"""Training-run analytics over the run table (one row per run)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tickscope.functions.ordering import number_within, with_position
from tickscope.functions.stats import exact_quantiles

# Defaults shown for runs without a name or a recorded model type.
UNNAMED_RUN = "Unnamed"
UNKNOWN_MODEL = "Unknown"
# Metrics listed first when present; any others follow alphabetically.
PREFERRED_METRICS = ("auc", "accuracy")
FINISHED = "FINISHED"


def model_type() -> F.Column:
    return F.coalesce(F.col("params")["model_type"], F.lit(UNKNOWN_MODEL))


def auc() -> F.Column:
    return F.col("metrics")["auc"]


def duration_s() -> F.Column:
    return (F.col("end_time") - F.col("start_time")) / F.lit(1000.0)


def metric_names(runs: DataFrame) -> list[str]:
    """Distinct metric names in the run table (a small vocabulary)."""
    found = {r[0] for r in runs.select(F.explode(F.map_keys("metrics"))).distinct().collect()}
    first = [m for m in PREFERRED_METRICS if m in found]
    return first + sorted(found - set(first))


def run_history(runs: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Runs newest first with short id, defaults, duration and one column per metric."""
    names = list(metrics) if metrics is not None else metric_names(runs)
    rows = runs.select(
        "run_id", F.substring("run_id", 1, 8).alias("short_id"), "experiment_id",
        F.coalesce(F.col("run_name"), F.lit(UNNAMED_RUN)).alias("run_name"),
        model_type().alias("model_type"), "status",
        F.timestamp_millis("start_time").alias("started_at"),
        duration_s().alias("duration_s"),
        *[F.col("metrics")[m].alias(m) for m in names],
        "start_time")
    ranked = with_position(rows, [F.col("start_time").desc(), F.col("run_id").asc()])
    return ranked.select("position", "run_id", "short_id", "experiment_id", "run_name", "model_type",
                         "status", "started_at", "duration_s", *names)


def experiment_runs(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Runs with their experiment's name; unmatched runs and experiments drop out."""
    names = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    return runs.join(names, ["experiment_id"], "inner").select(
        "run_id", "experiment_id", "experiment_name", "status")


def run_summary(runs: DataFrame) -> DataFrame:
    """One row: runs, mean duration of ended runs, best AUC, distinct experiments."""
    return runs.agg(
        F.count(F.lit(1)).alias("run_count"),
        F.avg(F.when(F.col("end_time").isNotNull(), duration_s())).alias("avg_duration_s"),
        F.max(auc()).alias("best_auc"),
        F.count_distinct("experiment_id").alias("experiment_count"))


def _with_auc(runs: DataFrame) -> DataFrame:
    return runs.filter(auc().isNotNull()).withColumn("model_type", model_type()).withColumn("auc", auc())


def auc_distribution(runs: DataFrame) -> DataFrame:
    """Box-plot statistics of AUC per model type, quartiles interpolated."""
    q = exact_quantiles(_with_auc(runs), "model_type", "auc",
                        [("auc_q1", 0.25), ("auc_median", 0.5), ("auc_q3", 0.75)])
    return q.select("model_type", "run_count", F.col("_min").alias("auc_min"), "auc_q1", "auc_median",
                    "auc_q3", F.col("_max").alias("auc_max"))


def auc_progress(runs: DataFrame) -> DataFrame:
    """AUC of each model type's runs, numbered in start order (ties by run_id)."""
    rows = _with_auc(runs).select("model_type", "run_id", "start_time", "auc")
    seq = number_within(rows, "model_type", [F.col("start_time").asc(), F.col("run_id").asc()], "seq")
    return seq.select("model_type", "seq", "run_id", "start_time", "auc")


def best_models(runs: DataFrame) -> DataFrame:
    """Version finished runs per model type; the best AUC is Production, the rest Staging."""
    rows = (_with_auc(runs).filter(F.col("status") == FINISHED)
            .select("model_type", "run_id", "start_time", "auc"))
    versioned = number_within(rows, "model_type", [F.col("start_time").asc(), F.col("run_id").asc()],
                              "version", as_int=True)
    best = versioned.groupBy("model_type").agg(F.max(F.struct("auc", "version")).alias("_best"))
    stage = F.when(F.col("_best.version") == F.col("version"), F.lit("Production")).otherwise(F.lit("Staging"))
    return (versioned.join(best, ["model_type"], "inner")
            .select("model_type", "run_id", "version", "auc", stage.alias("stage")))


def run_view(runs: DataFrame, experiments: DataFrame,
             metrics: Sequence[str] | None = None) -> DataFrame:
    """Run history of runs in listed experiments, with the experiment name.

    Positions keep the numbering of the full history.
    """
    history = run_history(runs, metrics)
    names = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    cols = [c for c in history.columns if c not in ("experiment_id",)]
    joined = history.join(names, ["experiment_id"], "inner")
    ordered = ["position", "run_id", "short_id", "experiment_name"] + [
        c for c in cols if c not in ("position", "run_id", "short_id")]
    return joined.select(*ordered)
