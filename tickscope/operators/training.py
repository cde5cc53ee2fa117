"""Training sets, splits, model fitting, scoring and evaluation on Spark ML.

Labels and splits come from a hash of the row key, so they are the same on
every run and partitioning and need no shuffle. Fitting uses Spark ML
estimators, which aggregate statistics across executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from tickscope.functions.ordering import with_position
from tickscope.functions.stats import rank_sum_auc
from tickscope.functions.timegroups import DAY_US, interval_us, time_us

ANOMALY_INPUTS = ["price", "volume", "ma_1min", "volatility_1min", "volume_change_pct"]
TREND_INPUTS = ["price", "ma_1min", "volatility_1min", "volume_change_pct"]
KEY = ["symbol", "event_timestamp"]
# Trainer defaults: a 20-tree forest of depth 5 with Gini impurity and 32 bins,
# and a logistic regression of at most 20 iterations without regularisation.
FOREST_TREES, FOREST_DEPTH, FOREST_BINS = 20, 5, 32
TREND_MAX_ITER = 20
SEED = 42
SPLIT_WEIGHTS = (0.8, 0.2)
PLACEHOLDER_RATE = 0.1
TRAINING_CAP = 1000
RETRAIN_HOUR = 2

_HASH_RANGE = 1 << 30


def _zero(col: str) -> Column:
    c = F.col(col)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def _uniform(seed: int, *cols: str) -> Column:
    """A pseudo-random number in [0, 1) from a hash of the row key and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_HASH_RANGE)).cast("double") / F.lit(float(_HASH_RANGE))


def anomaly_training_set(flagged: DataFrame) -> DataFrame:
    """Window measures with the anomaly flag as a 0/1 label; gaps become 0."""
    return flagged.select(
        "symbol", "event_timestamp",
        _zero("price").alias("price"), _zero("volume").alias("volume"),
        _zero("price_mean").alias("ma_1min"), _zero("price_stddev").alias("volatility_1min"),
        _zero("volume_change_pct").alias("volume_change_pct"),
        F.col("is_anomaly").cast("int").alias("label"))


def trend_training_set(features: DataFrame) -> DataFrame:
    """Window measures labelled 1 when the close is strictly above the mean."""
    above = F.coalesce((F.col("price") > F.col("price_mean")) & ~F.isnan("price") & ~F.isnan("price_mean"),
                       F.lit(False))
    return features.select(
        "symbol", "event_timestamp",
        _zero("price").alias("price"), _zero("price_mean").alias("ma_1min"),
        _zero("price_stddev").alias("volatility_1min"), _zero("volume_change_pct").alias("volume_change_pct"),
        above.cast("int").alias("label"))


def placeholder_labels(features: DataFrame, rate: float = PLACEHOLDER_RATE, seed: int = SEED) -> DataFrame:
    """Mark about ``rate`` of the windows as anomalies, by a hash of the window key.

    Only for training when no real anomaly flag exists.
    """
    label = (_uniform(seed, *KEY) < F.lit(rate)).cast("int")
    return features.select(*KEY, label.alias("label"))


def split_rows(df: DataFrame, weights: Sequence[float] = SPLIT_WEIGHTS, seed: int = SEED) -> DataFrame:
    """Add ``split``: "train" or "test" by a seeded hash of the row key."""
    train_share = weights[0] / float(sum(weights))
    return df.withColumn("split", F.when(_uniform(seed, *KEY) < F.lit(train_share), F.lit("train"))
                         .otherwise(F.lit("test")))


def assemble_features(rows: DataFrame, inputs: Sequence[str] = ANOMALY_INPUTS) -> DataFrame:
    """The inputs packed into one array, in the given order."""
    return rows.select(*KEY, F.array(*[F.col(c).cast("double") for c in inputs]).alias("features"), "label")


def scale_features(rows: DataFrame, inputs: Sequence[str] = TREND_INPUTS) -> DataFrame:
    """Each input divided by its sample deviation over all rows, not centred.

    The deviations are one global aggregate (a one-row table, broadcast).
    """
    stds = rows.agg(*[F.stddev_samp(c).alias("_s_" + c) for c in inputs])
    joined = rows.crossJoin(F.broadcast(stds))
    scaled = [F.when(F.col("_s_" + c).isNotNull() & (F.col("_s_" + c) > 0), F.col(c) / F.col("_s_" + c))
              .otherwise(F.lit(0.0)) for c in inputs]
    return joined.select(*KEY, F.array(*scaled).alias("scaled"), "label")


def capped_training_rows(features: DataFrame, n: int = TRAINING_CAP) -> DataFrame:
    """The first ``n`` feature rows in time order (a top-k), numbered."""
    order = [F.col("event_timestamp").asc(), F.col("symbol").asc(), F.col("window_start").asc()]
    first = features.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                        "symbol", "event_timestamp", "price")


def require_both_labels(rows: DataFrame, what: str) -> int:
    """Count the rows and fail clearly unless both labels occur."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("label").alias("k")).first()
    if stats["k"] < 2:
        raise ValueError(f"{what}: training rows hold only one label ({stats['n']} rows); "
                         "a classifier needs both classes")
    return int(stats["n"])


def anomaly_pipeline(trees: int = FOREST_TREES, depth: int = FOREST_DEPTH, seed: int = SEED) -> Pipeline:
    assembler = VectorAssembler(inputCols=ANOMALY_INPUTS, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                                    impurity="gini", maxBins=FOREST_BINS, seed=seed)
    return Pipeline(stages=[assembler, forest])


def trend_pipeline(max_iter: int = TREND_MAX_ITER, inputs: Sequence[str] = TREND_INPUTS) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    reg = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0,
                             elasticNetParam=0.0, threshold=0.5)
    return Pipeline(stages=[assembler, scaler, reg])


def fit_and_save(pipeline: Pipeline, train: DataFrame, path: str, what: str):
    """Fit, save to ``path`` and reload; returns (fitted, reloaded, train_rows).

    Scoring always uses the reloaded model: it is what later jobs will load,
    and unlike the freshly fitted one it carries no training summary bound to
    the session.
    """
    n = require_both_labels(train, what)
    fitted = pipeline.fit(train)
    fitted.write().save(path)
    return fitted, PipelineModel.load(path), n


def fit_anomaly_model(train: DataFrame, path: str, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
                      seed: int = SEED):
    """Fit and save the anomaly forest; fails clearly when only one label is present."""
    return fit_and_save(anomaly_pipeline(trees, depth, seed), train, path, "anomaly model")


def fit_trend_model(train: DataFrame, path: str, max_iter: int = TREND_MAX_ITER,
                    inputs: Sequence[str] = TREND_INPUTS):
    """Fit and save the unregularised trend regression on scaled inputs."""
    return fit_and_save(trend_pipeline(max_iter, inputs), train, path, "trend model")


def score_rows(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw two-class margin, probability of class 1 and predicted class, with the columns of ``rows`` named in ``keep``."""
    scored = model.transform(rows)
    return scored.select(*KEY, *keep, vector_to_array("rawPrediction").alias("raw_score"),
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("double").alias("prediction"))


def roc_auc(rows: DataFrame, score: str = "volatility_1min", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve of ``score`` for ``label`` (ties count half)."""
    return rank_sum_auc(rows, score, label)


def roc_auc_binned(rows: DataFrame, score: str = "volatility_1min", label: str = "label",
                   bins: int = 1000) -> DataFrame:
    """ROC AUC as Spark's evaluator reports it, from a curve thinned to ``bins`` points."""
    spark = rows.sparkSession
    counts = rows.agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("p"),
                      F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("n")).first()
    pos, neg = int(counts["p"] or 0), int(counts["n"] or 0)
    auc = None
    if pos and neg:
        ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC",
                                           numBins=bins)
        auc = float(ev.evaluate(rows.select(F.col(score).cast("double").alias(score),
                                            F.col(label).cast("double").alias(label))))
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives bigint, negatives bigint")


def forecast_rows(labels: DataFrame, trend_rows: DataFrame) -> DataFrame:
    """Forward labels beside the four trend inputs of the same window."""
    return labels.select(*KEY, "label").join(trend_rows.select(*KEY, *TREND_INPUTS), KEY, "inner")


def with_daily_runs(rows: DataFrame, horizon: str = "1 minute", hour: int = RETRAIN_HOUR) -> DataFrame:
    """Number the daily runs at ``hour`` UTC: the first that knows a row's label, and the one that is tested on it.

    A label is known ``horizon`` after its window; a run is tested on the 24 hours after it.
    """
    def run_from(us: Column) -> Column:
        return F.ceil((us - F.lit(hour * 3_600_000_000)) / F.lit(DAY_US))

    t = time_us("event_timestamp")
    return rows.withColumns({"known_from": run_from(t + interval_us(horizon)), "tested_by": run_from(t) - 1})


def forward_training_rows(labels: DataFrame, trend_rows: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Forward labels with the trend inputs, split by time into train and test.

    Window ends are numbered in time order (distributed); the earliest
    ``train_share`` of the distinct ends train and the rest test.
    """
    rows = forecast_rows(labels, trend_rows)
    ends = rows.select("event_timestamp").distinct()
    numbered = with_position(ends, [F.col("event_timestamp").asc()], "_end_rank")
    total = numbered.agg(F.count(F.lit(1)).alias("_ends"))
    cut = numbered.crossJoin(F.broadcast(total)).select(
        "event_timestamp",
        F.when(F.col("_end_rank") <= F.floor(F.col("_ends") * F.lit(train_share)), F.lit("train"))
        .otherwise(F.lit("test")).alias("split"))
    return rows.join(cut, ["event_timestamp"], "inner")
