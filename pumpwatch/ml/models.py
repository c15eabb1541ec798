"""Health-state classifiers and remaining-life regressors with Spark ML.

Training rows are the engineered feature table with a known health class and
remaining life. Every fit is a distributed Spark ML job; the driver only holds
fitted models and a few summary numbers (feature list, category labels,
baseline, medians). Short pump histories leave lag features NULL; when
vectors are assembled a NULL lag takes the row's current channel value.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.operators.encode import fold_state
from pumpwatch.operators.features import feature_columns
from pumpwatch.schemas import CHANNELS, HEALTH_CLASSES, LAG_ROWS
from pumpwatch.session import path_exists, read_text_file, write_text_file


def _active() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("model artifacts need an active Spark session")
    return spark

SEED = 42


def model_features(channels: list[str] = CHANNELS) -> list[str]:
    return feature_columns(channels) + ["machine_model_code"]


def labelled(feats: DataFrame) -> DataFrame:
    """Rows with a known health class (``label``) and remaining life."""
    _, class_id, _ = fold_state(F.col("failure_state"))
    return feats.withColumn("label", class_id.cast("double")).where(F.col("label").isNotNull() & F.col("rul_hours").isNotNull())


def filled_inputs(df: DataFrame, features: list[str]) -> DataFrame:
    """Model-ready columns: NULL lags take the current channel value, other NULLs 0."""
    out = []
    for f in features:
        base = next((c for c in CHANNELS if any(f == f"{c}_lag_{k}" for k in LAG_ROWS)), None)
        col = F.col(f).cast("double")
        if base is not None:
            col = F.coalesce(col, F.col(base).cast("double"))
        out.append(F.coalesce(col, F.lit(0.0)).alias(f))
    keep = [c for c in df.columns if c not in features]
    return df.select(*keep, *out)


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """weight = n / (k * n_class): class sizes from a partial count, joined back by broadcast."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = sizes.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = sizes.crossJoin(tot).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(w), label)


def classifiers(light: bool = True) -> dict:
    """Candidate classifiers by name (balanced class weights where supported)."""
    trees = 40 if light else 300
    return {
        "decision_tree": DecisionTreeClassifier(maxDepth=8, weightCol="weight", seed=SEED),
        "random_forest": RandomForestClassifier(numTrees=trees, maxDepth=12, weightCol="weight", seed=SEED),
        "boosted_trees": OneVsRest(classifier=GBTClassifier(maxIter=20 if light else 300, maxDepth=6, stepSize=0.1, seed=SEED), weightCol="weight", parallelism=len(HEALTH_CLASSES)),
        "logistic": LogisticRegression(maxIter=100, weightCol="weight", family="multinomial"),
    }


def regressors(light: bool = True) -> dict:
    trees = 40 if light else 300
    return {
        "decision_tree": DecisionTreeRegressor(maxDepth=8, seed=SEED),
        "random_forest": RandomForestRegressor(numTrees=trees, maxDepth=12, seed=SEED),
        "boosted_trees": GBTRegressor(maxIter=20 if light else 300, maxDepth=6, stepSize=0.1, seed=SEED),
        "linear": LinearRegression(maxIter=100),
    }


def training_points(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``rows`` as one vector column ``features`` beside the columns ``keep``, for fits that read them many times.

    Trees send sums of every node from each partition at each level, so there are at most two
    partitions per core: what a fit shuffles then depends on the trees and not on the rows.
    """
    points = VectorAssembler(inputCols=features, outputCol="features").transform(rows).select("features", *keep)
    return points.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)


def spread_points(rows: DataFrame, features: list[str], keep: list[str], key: str) -> DataFrame:
    """``training_points`` in one equal partition per core, however few files ``rows`` come from.

    For narrow rows, as each one is shuffled. Ordered by ``key``, so that a fit can be repeated.
    """
    parts = rows.sparkSession.sparkContext.defaultParallelism
    spread = rows.select(key, *features, *keep).repartition(parts, key).sortWithinPartitions(key)
    return VectorAssembler(inputCols=features, outputCol="features").transform(spread).select("features", *keep)


def _fitted(estimator, rows: DataFrame, features: list[str], keep: list[str]) -> PipelineModel:
    """``estimator`` fitted on ``rows``; rows that hold ``features`` already are taken as they are."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    if "features" in rows.columns:
        return PipelineModel([assembler, estimator.fit(rows)])
    points = training_points(rows, features, keep).persist()
    try:
        return PipelineModel([assembler, estimator.fit(points)])
    finally:
        points.unpersist()


def fit_classifier(train: DataFrame, features: list[str], name: str = "random_forest", light: bool = True) -> PipelineModel:
    est = classifiers(light)[name]
    est = est.setFeaturesCol("features").setLabelCol("label")
    if isinstance(est, OneVsRest):
        est = est.setPredictionCol("prediction")
    return _fitted(est, balanced_weights(train), features, ["label", "weight"])


def fit_regressor(train: DataFrame, features: list[str], name: str = "random_forest", light: bool = True) -> PipelineModel:
    est = regressors(light)[name].setFeaturesCol("features").setLabelCol("rul_hours").setPredictionCol("rul_pred")
    return _fitted(est, train, features, ["rul_hours"])


def class_probabilities(scored: DataFrame) -> DataFrame:
    """Add ``probs`` (array of the three class probabilities). Models without a
    probability column (one-vs-rest) get softmax-normalised raw scores."""
    if "probability" in scored.columns:
        return scored.withColumn("probs", _three(vector_to_array("probability")))
    raw = vector_to_array("rawPrediction")
    ex = F.transform(raw, lambda x: F.exp(x))
    norm = F.transform("_ex", lambda x: x / F.aggregate("_ex", F.lit(0.0), lambda a, b: a + b))
    return scored.withColumn("_ex", ex).withColumn("probs", _three(norm)).drop("_ex")


def _three(probs):
    """Pad to one probability per health class (a model may have seen fewer classes)."""
    zeros = F.array(*[F.lit(0.0)] * len(HEALTH_CLASSES))
    return F.slice(F.concat(probs, zeros), 1, len(HEALTH_CLASSES))


def predict(clf: PipelineModel, reg: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add class, state, confidence, probs and (when a regressor is given) rul_pred."""
    scored = class_probabilities(_transformed(clf, df)).drop("rawPrediction", "probability")
    names = F.array(*[F.lit(n) for n in HEALTH_CLASSES])
    scored = scored.withColumn("pred_class", F.col("prediction").cast("int")).withColumn(
        "pred_state", F.element_at(names, F.col("pred_class") + 1)
    ).withColumn("confidence", F.array_max("probs")).drop("prediction")
    if reg is not None:
        scored = _transformed(reg, scored)
    return scored.drop("features")


def _transformed(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the model's output; a vector ``features`` that it holds already is used again."""
    return model.stages[-1].transform(df) if "features" in df.columns else model.transform(df)


def predicted_life(reg: PipelineModel, df: DataFrame) -> DataFrame:
    """(truth, pred): remaining life and its prediction, never below zero."""
    return _transformed(reg, df).select(F.col("rul_hours").alias("truth"), F.greatest(F.col("rul_pred"), F.lit(0.0)).alias("pred"))


@dataclass
class Artifacts:
    """A registered model version: fitted models plus what scoring needs."""

    version: str
    features: list[str]
    model_labels: list[str]
    baseline: dict[str, list[float]]
    medians: dict[str, float | None]
    metrics: dict[str, float] = field(default_factory=dict)
    # mean of every feature over a seeded sample of training rows: what attributions compare with
    background: dict[str, float] = field(default_factory=dict)
    # channel -> mean and population std of the training rows
    scaler: dict[str, list[float]] = field(default_factory=dict)
    classifier_name: str = "random_forest"
    regressor_name: str = "random_forest"
    classifier: PipelineModel | None = None
    regressor: PipelineModel | None = None

    def save(self, path: str) -> None:
        """Write to a new folder: models first and the metadata file last, so a version
        is complete when its metadata exists and an interrupted save is never loaded."""
        self.classifier.write().save(f"{path}/classifier")
        self.regressor.write().save(f"{path}/regressor")
        meta = {f.name: getattr(self, f.name) for f in fields(self) if f.name not in ("classifier", "regressor")}
        write_text_file(_active(), f"{path}/metadata.json", json.dumps(meta, indent=1, sort_keys=True))

    @staticmethod
    def exists(path: str) -> bool:
        return path_exists(_active(), f"{path}/metadata.json")

    @staticmethod
    def load(path: str) -> Artifacts:
        meta = json.loads(read_text_file(_active(), f"{path}/metadata.json"))
        art = Artifacts(**meta)
        art.classifier = PipelineModel.load(f"{path}/classifier")
        art.regressor = PipelineModel.load(f"{path}/regressor")
        return art


def time_split_column(seq: DataFrame) -> DataFrame:
    """'test' for the last max(1, floor(0.2 n)) rows of each pump (needs _pos, _n)."""
    n_test = F.greatest(F.lit(1), F.floor(F.col("_n") * 0.2))
    return seq.withColumn("split", F.when(F.col("_pos") > F.col("_n") - n_test, "test").otherwise("train"))


def hash_folds(df: DataFrame, k: int, key: str, label: str | None = None, seed: int = SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1 by a seeded hash of ``key``. With ``label`` the folds are
    stratified: each class is cut at its k-quantiles of the hash (exact distributed order
    statistics), so every fold holds an equal share of every class."""
    from pumpwatch.operators.quantiles import order_statistics
    from pumpwatch.plans.survey import seeded_hash

    h = seeded_hash(F.col(key), seed)
    if label is None:
        return df.withColumn("fold", F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(k)).cast("int"))
    data = df.withColumn("_h", h)
    sizes = data.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    ranks = sizes.select(label, F.explode(F.sequence(F.lit(1), F.lit(k - 1))).alias("_j"), "_n").select(
        label, F.floor(F.col("_j") * F.col("_n") / k).cast("long").alias("rank")
    ).where(F.col("rank") > 0).distinct()
    cuts = order_statistics(data.select(label, F.col("_h").alias("_v")), [label], ranks).groupBy(label).agg(
        F.array_sort(F.collect_list("x")).alias("_cuts")
    )
    out = data.join(F.broadcast(cuts), label, "left")
    fold = F.size(F.filter(F.coalesce(F.col("_cuts"), F.array().cast("array<double>")), lambda t: t <= F.col("_h")))
    return out.withColumn("fold", fold.cast("int")).drop("_h", "_cuts")
