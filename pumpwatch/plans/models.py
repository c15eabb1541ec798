"""Model jobs: training runs, cross-validation, feature ranking, scoring, persistence, attribution."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.functions.columns import utc_literal
from pumpwatch.ml import models as mm
from pumpwatch.ml import occlusion as occluding
from pumpwatch.ml import scoring, shapley
from pumpwatch.ml import training as tr
from pumpwatch.operators import metrics as mx
from pumpwatch.operators import profile
from pumpwatch.operators.audit import audit_rows, next_audit_id
from pumpwatch.operators.drift import drift_reference
from pumpwatch.operators.encode import code_of
from pumpwatch.operators.quantiles import column_quantiles
from pumpwatch.operators.registry import folded
from pumpwatch.operators.rules import estimated_replacement, recommended_action, rul_severity
from pumpwatch.operators.selection import correlation_prune
from pumpwatch.plans.common import AS_OF, REF_END, raw_readings, reference_period
from pumpwatch.plans.telemetry import candidate_features
from pumpwatch.schemas import AUDIT_SCHEMA, CHANNELS, HEALTH_CLASSES, READING_COLUMNS
from pumpwatch.session import fresh_path, path_exists, shared_path
from pumpwatch.sources import requests as req
from pumpwatch.sources import uploads as upl
from pumpwatch.sources.tables import read_table, require_columns, require_rows

TOP_K = 15


def _model(spark: SparkSession, folder: str) -> mm.Artifacts:
    return tr.scoring_model(spark, folder, raw_readings(spark, folder))


def _features(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[str]]:
    return tr.prepared_for(spark, _readings_file(folder), raw_readings(spark, folder))


def _readings_file(folder: str) -> str:
    return f"{folder.rstrip('/')}/pump_readings.parquet"


def train_health_models(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline, features, correlation pruning, per-pump time split, four classifiers and four
    regressors, best pick, registration of the best pair and its drift reference."""
    seq, feats, labels = _features(spark, folder)
    pruned = correlation_prune(feats, candidate_features(feats.columns))
    kept = [r["feature"] for r in pruned.where("kept").orderBy("position").collect()]
    features = kept if "machine_model_code" in kept else kept + ["machine_model_code"]
    comparison = tr.compare_models(spark, feats, features)
    best_c, best_r = tr.pick_best(comparison)
    art, _ = tr.train_version(spark, raw_readings(spark, folder), "new", best_c, best_r, features, source_file=_readings_file(folder))
    version = tr.register(spark, art, folder, {"drift_reference": drift_reference(reference_period(seq, REF_END))})
    return comparison.withColumn("is_best", ((F.col("kind") == "classifier") & (F.col("model") == best_c)) | ((F.col("kind") == "regressor") & (F.col("model") == best_r))).withColumn(
        "registered_version", F.lit(version)
    )


RETRAINING = (
    "model_version string, current_version string, errors array<string>, n_training_rows long, n_test_rows long, "
    "new_f1 double, current_f1 double, new_rmse double, current_rmse double, recommend boolean"
)


def retrain_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train a new model version on the labelled telemetry, register it, and say whether to promote it.

    Validation errors are reported; readings with unknown states take no part in training. The
    stable version and the new one are tested on the same readings, the last of each pump.
    The drift reference and background sample of the training readings are stored with the
    version. Nothing is promoted.
    """
    raw = raw_readings(spark, folder)
    # the file's own columns: the declared schema would supply a missing one as NULL
    require_columns(spark.read.parquet(_readings_file(folder)), READING_COLUMNS)
    require_rows(raw, "labelled telemetry")
    report = profile.validation_report(raw)[0].first()
    current = _model(spark, folder)
    new, scored = tr.train_version(spark, raw, "new", source_file=_readings_file(folder))
    _, feats, _ = _features(spark, folder)
    known = mm.labelled(feats)
    rows = mm.filled_inputs(known.where(F.col("split") == "test"), current.features)
    old = tr.evaluate(mm.predict(current.classifier, current.regressor, rows))
    training = known.where(F.col("split") == "train")
    tr.register(spark, new, folder, {
        "drift_reference": drift_reference(training),
        "background_sample": tr.background_sample(mm.filled_inputs(training, new.features), new.features),
    })
    f1, rmse = "classifier_test_f1_macro", "regressor_test_rmse_hours"
    return spark.createDataFrame([(
        new.version, current.version, list(report["errors"]), new.metrics["n_training_rows"], scored.count(),
        new.metrics[f1], old[f1], new.metrics[rmse], old[rmse], better(new.metrics[f1], old[f1], new.metrics[rmse], old[rmse]),
    )], RETRAINING)


def better(new_f1: float | None, old_f1: float | None, new_rmse: float | None, old_rmse: float | None) -> bool:
    """Neither metric worse and one of them better; never without all four."""
    if None in (new_f1, old_f1, new_rmse, old_rmse):
        return False
    return new_f1 >= old_f1 and new_rmse <= old_rmse and (new_f1, new_rmse) != (old_f1, old_rmse)


def train_survey_models(spark: SparkSession, folder: str) -> DataFrame:
    """Health-state, fault-type and remaining-life models on the survey, stratified 80/20."""
    from pumpwatch.operators.encode import fitted_labels
    from pumpwatch.plans.survey import stratified_assign, survey

    df = survey(spark, folder)
    split = stratified_assign(df, "health_status", "record_id", 42, 0.2)
    cats = {c: fitted_labels(df, c) for c in ["machine_model", "location", "health_status", "fault_type"]}
    enc = split.select(
        "*", *[code_of(F.col(c), labels).cast("double").alias(f"{c}_code") for c, labels in cats.items()]
    )
    feats = ["vibration", "temperature", "pressure", "flow_rate", "operating_hours", "machine_model_code", "location_code"]
    targets = ["health_status_code", "fault_type_code", "remaining_useful_life_hours", "split"]
    data = mm.spread_points(enc.withColumn("operating_hours", F.col("operating_hours").cast("double")), feats, targets, "record_id").cache()
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    rows = []
    for target, labels in [("health_status", cats["health_status"]), ("fault_type", cats["fault_type"])]:
        weighted = mm.balanced_weights(train, f"{target}_code")
        model = RandomForestClassifier(numTrees=40, maxDepth=10, seed=42, labelCol=f"{target}_code", weightCol="weight").fit(weighted)
        pred = model.transform(test).select(
            F.element_at(F.array(*[F.lit(x) for x in labels]), F.col(f"{target}_code").cast("int") + 1).alias("truth"),
            F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1).alias("pred"),
        )
        m = mx.classification_metrics(pred).first()
        rows += [(target, "accuracy", m["accuracy"]), (target, "precision_macro", m["precision_macro"]),
                 (target, "recall_macro", m["recall_macro"]), (target, "f1_macro", m["f1_macro"])]
    reg = RandomForestRegressor(numTrees=40, maxDepth=10, seed=42, labelCol="rul").fit(
        train.withColumn("rul", F.col("remaining_useful_life_hours").cast("double"))
    )
    r = mx.regression_metrics(reg.transform(test).select(F.col("remaining_useful_life_hours").cast("double").alias("truth"), F.col("prediction").alias("pred"))).first()
    rows += [("remaining_useful_life_hours", "mae", r["mae"]), ("remaining_useful_life_hours", "rmse", r["rmse"]), ("remaining_useful_life_hours", "r2", r["r2"])]
    data.unpersist()
    return spark.createDataFrame([(a, b, float(c) if c is not None else None) for a, b, c in rows], "target string, metric string, value double")


def cv_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified k-fold macro F1 of the forest classifier on the training rows, k = min(5, smallest class)."""
    _, feats, _ = _features(spark, folder)
    features = mm.model_features()
    data = mm.filled_inputs(mm.labelled(feats), features).where(F.col("split") == "train")
    smallest = data.groupBy("label").count().agg(F.min("count")).first()[0] or 0
    k = min(5, smallest)
    if k < 2:
        return spark.createDataFrame([(k, None, None)], "k int, f1_mean double, f1_std double")
    data = mm.training_points(mm.hash_folds(data, k, "reading_id", "label"), features, ["label", "fold"]).persist()
    scores = []
    for fold in range(k):
        model = mm.fit_classifier(data.where(F.col("fold") != fold), features)
        m = tr.evaluate(mm.predict(model, None, data.where(F.col("fold") == fold)))
        scores.append(m["classifier_test_f1_macro"])
    data.unpersist()
    mean = sum(scores) / k
    std = (sum((s - mean) ** 2 for s in scores) / k) ** 0.5
    return spark.createDataFrame([(k, mean, std)], "k int, f1_mean double, f1_std double")


def cv_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold (seeded hash) cross-validated MAE of the forest regressor on the training rows."""
    _, feats, _ = _features(spark, folder)
    features = mm.model_features()
    train = mm.filled_inputs(mm.labelled(feats), features).where(F.col("split") == "train")
    data = mm.training_points(mm.hash_folds(train, 5, "reading_id"), features, ["rul_hours", "fold"]).persist()
    maes = []
    for fold in range(5):
        model = mm.fit_regressor(data.where(F.col("fold") != fold), features)
        r = mx.regression_metrics(mm.predicted_life(model, data.where(F.col("fold") == fold))).first()
        maes.append(r["mae"])
    data.unpersist()
    mean = sum(maes) / 5
    std = (sum((m - mean) ** 2 for m in maes) / 5) ** 0.5
    return spark.createDataFrame([(5, mean, std)], "k int, mae_mean double, mae_std double")


def _ranked(spark: SparkSession, names: list[str], values, column: str) -> DataFrame:
    rows = sorted(zip(names, [float(v) for v in values]), key=lambda t: -t[1])
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)], f"feature string, {column} double, {column}_rank int")


def rf_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Forest importances for the health class (balanced weights) and for remaining life."""
    _, feats, _ = _features(spark, folder)
    features = mm.model_features()
    data = mm.filled_inputs(mm.labelled(feats), features).where(F.col("split") == "train")
    data = mm.training_points(data, features, ["label", "rul_hours"]).persist()
    clf = mm.fit_classifier(data, features).stages[-1]
    reg = mm.fit_regressor(data, features).stages[-1]
    data.unpersist()
    a = _ranked(spark, features, clf.featureImportances.toArray(), "class_importance")
    b = _ranked(spark, features, reg.featureImportances.toArray(), "rul_importance")
    return a.join(b, "feature")


def _rfe(data: DataFrame, features: list[str], regression: bool, keep: int = TOP_K, step: int = 3) -> list[tuple[str, int]]:
    """Recursive elimination: fit a depth-8 tree, drop the ``step`` least important, repeat.

    Without features that it never splits on, the same tree would grow again: it is fitted anew
    only where it may change.
    """
    current = list(features)
    dropped = []
    rnd = 0
    tree = None
    while len(current) > keep:
        rnd += 1
        if tree is None:
            tree = _elimination_tree(data, current, regression)
            importance = dict(zip(current, tree.featureImportances.toArray()))
        least = sorted(current, key=importance.get)[: min(step, len(current) - keep)]
        dropped += [(f, rnd) for f in reversed(current) if f in least]
        current = [f for f in current if f not in least]
        if any(importance[f] > 0 for f in least) or not (regression or _unpruned(data.sparkSession, tree)):
            tree = None
    return [(f, 0) for f in current] + dropped


def _elimination_tree(data: DataFrame, features: list[str], regression: bool):
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    est = DecisionTreeRegressor(maxDepth=8, labelCol="rul_hours", seed=42) if regression else DecisionTreeClassifier(maxDepth=8, labelCol="label", seed=42)
    return est.fit(rows)


def _unpruned(spark: SparkSession, tree) -> bool:
    """Whether a classification tree surely shows every split it made.

    Spark removes splits between leaves of the same class, which leaves a mixed leaf above the greatest depth.
    """
    nodes = shapley.tree_nodes(spark, PipelineModel([tree]))[0]
    waiting = [(0, 0)]
    while waiting:
        at, depth = waiting.pop()
        left, right, *_, outputs = nodes[at]
        if left >= 0:
            waiting += [(left, depth + 1), (right, depth + 1)]
        elif depth < tree.getMaxDepth() and max(outputs) < 1:
            return False
    return True


def rfe_select(spark: SparkSession, folder: str) -> DataFrame:
    _, feats, _ = _features(spark, folder)
    features = mm.model_features()
    data = mm.filled_inputs(mm.labelled(feats), features).where(F.col("split") == "train").select("label", "rul_hours", *features).cache()
    out = [("class", f, r) for f, r in _rfe(data, features, False)] + [("rul", f, r) for f, r in _rfe(data, features, True)]
    data.unpersist()
    return spark.createDataFrame(
        [(t, f, r == 0, r if r else None) for t, f, r in out], "target string, feature string, selected boolean, eliminated_in_round int"
    )


def feature_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Pruned candidates appearing in any of six top-15 lists, in candidate order."""
    _, feats, _ = _features(spark, folder)
    cands = candidate_features(feats.columns)
    pruned = correlation_prune(feats, cands)
    data = mm.filled_inputs(mm.labelled(feats), cands).where(F.col("split") == "train").select("label", "rul_hours", *cands)
    votes: dict[str, set] = {c: set() for c in cands}
    points = mm.training_points(data, cands, ["label", "rul_hours"]).persist()
    clf = mm.fit_classifier(points, cands).stages[-1].featureImportances.toArray()
    reg = mm.fit_regressor(points, cands).stages[-1].featureImportances.toArray()
    points.unpersist()
    data = data.cache()
    for name, imp in [("class_importance", clf), ("rul_importance", reg)]:
        for i in sorted(range(len(cands)), key=lambda i: -imp[i])[:TOP_K]:
            votes[cands[i]].add(name)
    for name, mi in binned_information(data, cands).items():
        for f in sorted(mi, key=lambda f: -mi[f])[:TOP_K]:
            votes[f].add(name)
    for name, regression in [("class_elimination", False), ("rul_elimination", True)]:
        for f, r in _rfe(data, cands, regression):
            if r == 0:
                votes[f].add(name)
    data.unpersist()
    kept = {r["feature"]: r["position"] for r in pruned.where("kept").collect()}
    rows = [(kept[f], f, sorted(votes[f])) for f in cands if f in kept and votes[f]]
    return spark.createDataFrame(sorted(rows), "position int, feature string, votes array<string>")


def binned_information(data: DataFrame, cols: list[str]) -> dict[str, dict[str, float]]:
    """Mutual information of each feature's decile bin with the label, and with the decile of remaining life.

    One pass over the deciles' values and one over the rows; tasks add up the joint counts of all features.
    """
    edges = column_quantiles(data, [*cols, "rul_hours"], [i / 10 for i in range(1, 10)])
    if not edges:
        return {"class_information": {}, "rul_information": {}}
    targets = {"class_information": len(HEALTH_CLASSES), "rul_information": 10}
    shape = (len(cols), 10, sum(targets.values()))

    def joint(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            *values, life, label = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            own = label.astype(int), len(HEALTH_CLASSES) + np.searchsorted(edges["rul_hours"], life)
            for i, (name, value) in enumerate(zip(cols, values)):
                at = np.searchsorted(edges[name], value) * shape[2]
                total[i] += sum(np.bincount(at + t, minlength=10 * shape[2]) for t in own).reshape(shape[1:])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.int64()))], ["counts"])

    numbers = [F.col(c).cast("double").alias(c) for c in (*cols, "rul_hours", "label")]
    parts = data.select(*numbers).mapInArrow(joint, "counts array<long>").select(F.posexplode("counts").alias("at", "part"))
    total = np.zeros(int(np.prod(shape)))
    for row in parts.groupBy("at").agg(F.sum("part").alias("whole")).collect():
        total[row["at"]] = row["whole"]
    both = np.split(total.reshape(shape), [len(HEALTH_CLASSES)], axis=2)
    return {name: dict(zip(cols, map(_mutual_information, counts))) for name, counts in zip(targets, both)}


def _mutual_information(counts: np.ndarray) -> float:
    expected = counts.sum(axis=1, keepdims=True) * counts.sum(axis=0) / counts.sum()
    held = counts > 0
    return float((counts[held] / counts.sum() * np.log(counts[held] / expected[held])).sum())


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score accepted uploads; write CSV with header, append audit rows, return predictions."""
    art = _model(spark, folder)
    accepted, _rejected = upl.ingest_uploads(read_table(spark, folder, "reading_uploads"), AS_OF)
    preds, warnings = scoring.score_batch(accepted, art)
    run = fresh_path(spark, "scored_batches")
    start = time.monotonic()
    preds.write.parquet(f"{run}/predictions")
    seconds = time.monotonic() - start
    out = spark.read.parquet(f"{run}/predictions")
    out.write.option("header", True).csv(f"{run}/csv")
    warnings.write.parquet(f"{run}/warnings")
    append_audit(spark, out, run.rsplit("/", 1)[-1], seconds)
    return out


def append_audit(spark: SparkSession, scored: DataFrame, run_id: str, seconds: float) -> None:
    """One audit row per scored row, written as this run's partition (rerun-safe overwrite).

    ``seconds`` is how long scoring took; each row logs its share of it.
    """
    log = shared_path(spark, "audit")
    first_id = next_audit_id(spark.read.schema(AUDIT_SCHEMA).parquet(log)) if path_exists(spark, log) else 1
    rows = audit_rows(scored.withColumn("run_id", F.lit(run_id)), "run_id", first_id=first_id, latency_ms=1000 * seconds / max(scored.count(), 1))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(log)


def fleet(spark: SparkSession, folder: str, version: str | None) -> tuple[DataFrame, mm.Artifacts]:
    """Every pump's latest reading with features from its whole history, and the version that scores it."""
    if version is not None and version not in folded(tr.registry_table(spark, folder)).first()["reg"]:
        raise ValueError(f"Model version {version} is not registered")
    art = tr.scoring_model(spark, folder, raw_readings(spark, folder), version)
    _, feats, _ = _features(spark, folder)
    latest = Window.partitionBy("asset_id").orderBy(F.desc("reading_ts"), F.desc("reading_id"))
    last = feats.withColumn("_back", F.row_number().over(latest)).where(F.col("_back") == 1).drop("_back")
    return last.withColumn("machine_model_code", code_of(F.col("machine_model"), art.model_labels)), art


def score_fleet(spark: SparkSession, folder: str, as_of: str = AS_OF, model_version: str | None = None) -> DataFrame:
    """The maintenance plan: every pump's latest reading scored by the stable or the named version.

    Stores the plan and appends one audit row per pump. A version that is not registered is refused.
    """
    last, art = fleet(spark, folder, model_version)
    rul = F.col("rul_rule")
    plan = scoring.score_features(last, art).select(
        "asset_id", "reading_id", "reading_ts", "machine_model", "location", F.col("pred_state").alias("failure_state_predicted"), "confidence",
        rul.alias("rul_hours_predicted"), "diagnosed_fault", recommended_action(rul_severity(rul)).alias("recommended_action"),
        estimated_replacement(as_of, rul).alias("estimated_replacement"), F.lit(art.version).alias("model_version"), *CHANNELS,
    )
    run = fresh_path(spark, "maintenance_plans")
    start = time.monotonic()
    plan.write.parquet(run)
    seconds = time.monotonic() - start
    written = spark.read.parquet(run)
    append_audit(spark, written, run.rsplit("/", 1)[-1], seconds)
    return written.drop(*CHANNELS)


def remaining_life_reasons(spark: SparkSession, folder: str, model_version: str | None = None) -> DataFrame:
    """For each pump of the maintenance plan, the eight features that move its predicted remaining life most."""
    return scoring.remaining_life_reasons(*fleet(spark, folder, model_version))


def score_latest_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading of each pump per request, scored; one audit row appended per scored pump."""
    art = _model(spark, folder)
    readings, _rejected = req.ingest_requests(read_table(spark, folder, "reading_requests"))
    out, errors = scoring.score_latest(readings, art)
    run = fresh_path(spark, "scored_latest")
    start = time.monotonic()
    out.write.parquet(f"{run}/predictions")
    seconds = time.monotonic() - start
    errors.write.parquet(f"{run}/errored_requests")
    scored = spark.read.parquet(f"{run}/predictions")
    # of readings with the same time the last one was scored
    latest = Window.partitionBy("request_id", "asset_id").orderBy(F.desc("reading_ts"), F.desc("reading_no"))
    inputs = readings.withColumn("_back", F.row_number().over(latest)).where(F.col("_back") == 1).drop("_back")
    logged = inputs.join(scored, ["request_id", "asset_id", "reading_ts"]).select(
        "asset_id", "reading_ts", "machine_model", "location", "vibration_mm_s", "temperature_c", "pressure_psi", "flow_rate_m3_h",
        F.col("failure_state").alias("failure_state_predicted"), "confidence",
        F.col("remaining_useful_life").alias("rul_hours_predicted"), F.lit(art.version).alias("model_version"),
    )
    append_audit(spark, logged, run.rsplit("/", 1)[-1], seconds)
    return scored


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save a version, reload it, and compare predictions on the test rows."""
    raw = raw_readings(spark, folder)
    art, scored = tr.train_version(spark, raw, version="roundtrip", source_file=_readings_file(folder))
    path = fresh_path(spark, "models", "roundtrip")
    art.save(path)
    back = mm.Artifacts.load(path)
    _, feats, _ = _features(spark, folder)
    rows = mm.filled_inputs(mm.labelled(feats), art.features).where(F.col("split") == "test")
    a = mm.predict(art.classifier, art.regressor, rows).select("reading_id", F.col("pred_class").alias("c1"), F.col("rul_pred").alias("r1"), F.col("probs").alias("p1"))
    b = mm.predict(back.classifier, back.regressor, rows).select("reading_id", F.col("pred_class").alias("c2"), F.col("rul_pred").alias("r2"), F.col("probs").alias("p2"))
    cmp = a.join(b, "reading_id", "full")
    same = (F.col("c1") == F.col("c2")) & (F.col("r1") == F.col("r2")) & (F.col("p1") == F.col("p2"))
    return cmp.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(same, 0).otherwise(1)).cast("long").alias("n_mismatched"),
    ).select(
        F.lit(art.version).alias("model_version"), "n_rows", "n_mismatched", (F.col("n_mismatched") == 0).alias("identical"),
        F.lit(all(getattr(back, name) == getattr(art, name) for name in ("features", "model_labels", "baseline", "background", "scaler"))).alias("metadata_identical"),
    )


def occlusion_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per row and feature: change in predicted-class probability and in predicted RUL when the
    feature is replaced by its background mean (occlusion, not Shapley values).

    Background means come from the seeded reference sample."""
    art = _model(spark, folder)
    _, feats, _ = _features(spark, folder)
    data = mm.filled_inputs(feats, art.features)
    return occlusion(data, art, _background_means(data, art.features))


def _background_means(data: DataFrame, features: list[str]) -> dict[str, float]:
    return tr.background_means(data.where(F.col("reading_ts") < utc_literal(REF_END)), features)


def occlusion(data: DataFrame, art: mm.Artifacts, means: dict[str, float]) -> DataFrame:
    """One row per reading and feature: its value and what the predictions lose without it."""
    return occluded_readings(data, art, means).select("reading_id", "predicted_class", F.inline("moves")).select(
        "reading_id", "feature", "value", "predicted_class", "class_attribution", "rul_attribution"
    )


def occluded_readings(data: DataFrame, art: mm.Artifacts, means: dict[str, float]) -> DataFrame:
    """(reading_id, predicted_class, moves): per reading an array of (feature, value, class_attribution, rul_attribution)."""
    spark, names = data.sparkSession, art.features
    if not (shapley.sum_of_trees(art.classifier) and shapley.sum_of_trees(art.regressor)):
        move = F.struct("feature", "value", "class_attribution", "rul_attribution")
        return occlusion_by_scoring(data, art, means).groupBy("reading_id", "predicted_class").agg(F.collect_list(move).alias("moves"))
    trees = [occluding.model_trees(spark, model, [means[f] for f in names]) for model in (art.classifier, art.regressor)]
    found = occluding.with_attributions(data, *trees, names)
    zipped = F.arrays_zip(F.array(*map(F.lit, names)).alias("feature"), "value", F.col("by_class").alias("class_attribution"), F.col("by_life").alias("rul_attribution"))
    return found.select("reading_id", "predicted_class", zipped.cast(
        "array<struct<feature:string,value:double,class_attribution:double,rul_attribution:double>>").alias("moves"))


def occlusion_by_scoring(data: DataFrame, art: mm.Artifacts, means: dict[str, float]) -> DataFrame:
    """``occlusion`` for any kind of model: every reading is scored once more per feature."""
    base = mm.predict(art.classifier, art.regressor, data).select(
        "reading_id", *art.features, F.col("pred_class").alias("_keep_class"), F.col("probs").alias("_p0"), F.col("rul_pred").alias("_r0")
    )
    variants = base.select("*", F.explode(F.array(*[F.lit(f) for f in art.features])).alias("feature"))
    occluded = variants.select(
        "reading_id", "feature", "_keep_class", "_p0", "_r0",
        *[F.col(f).alias(f"_v_{f}") for f in art.features],
        *[F.when(F.col("feature") == f, F.lit(means[f])).otherwise(F.col(f)).alias(f) for f in art.features],
    )
    value = F.lit(None).cast("double")
    for f in art.features:
        value = F.when(F.col("feature") == f, F.col(f"_v_{f}")).otherwise(value)
    scored = mm.predict(art.classifier, art.regressor, occluded)
    return scored.select(
        "reading_id", "feature", value.alias("value"),
        F.col("_keep_class").alias("predicted_class"),
        (F.element_at("_p0", F.col("_keep_class") + 1) - F.element_at("probs", F.col("_keep_class") + 1)).alias("class_attribution"),
        (F.col("_r0") - F.col("rul_pred")).alias("rul_attribution"),
    )


def top_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Eight largest |attributions| per row with direction labels (per-row top-k)."""
    art = _model(spark, folder)
    _, feats, _ = _features(spark, folder)
    data = mm.filled_inputs(feats, art.features)
    return largest_moves(occluded_readings(data, art, _background_means(data, art.features)))


def largest_moves(found: DataFrame, top: int = 8) -> DataFrame:
    """The ``top`` largest class attributions of each reading, equal ones by feature name; readings aren't shuffled."""
    names = F.array(*[F.lit(n) for n in HEALTH_CLASSES])
    ordered = F.array_sort(F.transform("moves", lambda m: F.struct((-F.abs(m["class_attribution"])).alias("order"), m["feature"].alias("feature"), m["value"].alias("value"), m["class_attribution"].alias("by"))))
    ranked = found.select("reading_id", "predicted_class", F.posexplode(F.slice(ordered, 1, top)).alias("at", "move"))
    pos = F.when(F.col("predicted_class") == 0, F.lit("pushes_toward_normal")).otherwise(
        F.concat(F.lit("pushes_toward_"), F.element_at(names, F.col("predicted_class") + 1)))
    neg = F.when(F.col("predicted_class") == 0, F.lit("pushes_toward_failure")).otherwise(F.lit("pushes_away_from_prediction"))
    return ranked.select(
        "reading_id", (F.col("at") + 1).alias("rank"), F.col("move.feature").alias("feature"), F.round("move.by", 4).alias("attribution"), F.round("move.value", 4).alias("value"),
        F.when(F.col("move.by") > 0, pos).otherwise(neg).alias("direction"),
    )


def global_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Mean |attribution| per feature over the background sample."""
    art = _model(spark, folder)
    _, feats, _ = _features(spark, folder)
    data = mm.filled_inputs(feats, art.features)
    means = _background_means(data, art.features)
    bg = data.where(F.col("reading_ts") < utc_literal(REF_END)).withColumn("_h", F.xxhash64("reading_id", F.lit(42))).orderBy("_h", "reading_id").limit(500).drop("_h")
    att = occlusion(bg, art, means)
    return att.groupBy("feature").agg(
        F.avg(F.abs("class_attribution")).alias("mean_abs_class_attribution"), F.avg(F.abs("rul_attribution")).alias("mean_abs_rul_attribution"),
        F.count(F.lit(1)).alias("n_rows"),
    )

