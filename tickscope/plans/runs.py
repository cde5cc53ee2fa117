"""Training-run queries over the run and experiment tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import runs as rn
from tickscope.session import fresh_dir
from tickscope.sources import tables

log = logging.getLogger(__name__)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Runs newest first with one column per metric."""
    return rn.run_history(tables.model_runs(spark, root))


def experiment_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs with their experiment's name."""
    return rn.experiment_runs(tables.model_runs(spark, root), tables.experiments(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row run summary."""
    return rn.run_summary(tables.model_runs(spark, root))


def auc_distribution(spark: SparkSession, root: str) -> DataFrame:
    """AUC box-plot statistics per model type."""
    return rn.auc_distribution(tables.model_runs(spark, root))


def auc_progress(spark: SparkSession, root: str) -> DataFrame:
    """AUC per model type in start order."""
    return rn.auc_progress(tables.model_runs(spark, root))


def best_models(spark: SparkSession, root: str) -> DataFrame:
    """Versions per model type with the best AUC promoted to Production."""
    return rn.best_models(tables.model_runs(spark, root))


def run_view(spark: SparkSession, root: str) -> DataFrame:
    """The run page: history with experiment names; summary and AUC reports beside it."""
    runs, exps = tables.model_runs(spark, root), tables.experiments(spark, root)
    out = fresh_dir(spark, "run-view")
    for name, frame in (("run_summary", rn.run_summary(runs)),
                        ("auc_distribution", rn.auc_distribution(runs)),
                        ("auc_progress", rn.auc_progress(runs))):
        frame.write.parquet(f"{out}/{name}")
    log.info("run reports written to %s", out)
    return rn.run_view(runs, exps)
