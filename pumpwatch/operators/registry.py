"""Model registry as an append-only event table (register, promote, rollback).

The registry state is a fold over the events in event_id order. A registry is
small by nature (one event per model action), so the fold runs as one
``aggregate`` higher-order function over the ordered event array, JVM side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _step(acc, e):
    action, v = e["action"], e["model_version"]
    registered = F.coalesce(F.array_contains(acc["reg"], v), F.lit(False))
    is_reg = (action == "register") & v.isNotNull()
    first = is_reg & (F.size(acc["reg"]) == 0)
    valid_promote = (action == "promote") & v.isNotNull() & registered
    can_rollback = (action == "rollback") & (F.size(acc["hist"]) >= 2)
    reg = F.when(is_reg, F.array_append(acc["reg"], v)).otherwise(acc["reg"])
    hist = (
        F.when(first, F.array(v))
        .when(valid_promote, F.array_append(acc["hist"], v))
        .when(can_rollback, F.slice(acc["hist"], 1, F.size(acc["hist"]) - 1))
        .otherwise(acc["hist"])
    )
    promos = F.when(first | valid_promote, F.array_append(acc["promos"], v)).otherwise(acc["promos"])
    trail = F.array_append(
        acc["trail"], F.struct(e["event_id"].alias("event_id"), F.try_element_at(acc["hist"], F.lit(-1)).alias("stable_before"))
    )
    return F.struct(reg.alias("reg"), hist.alias("hist"), promos.alias("promos"), trail.alias("trail"))


def folded(events: DataFrame) -> DataFrame:
    """One row: the final registry state (registered versions, stable history, promotions, per-event trail)."""
    ordered = events.agg(
        F.array_sort(F.collect_list(F.struct("event_id", "action", "model_version"))).alias("ev")
    )
    zero = F.struct(
        F.array().cast("array<string>").alias("reg"), F.array().cast("array<string>").alias("hist"),
        F.array().cast("array<string>").alias("promos"),
        F.array().cast("array<struct<event_id:bigint,stable_before:string>>").alias("trail"),
    )
    return ordered.select(F.aggregate("ev", zero, _step).alias("s")).select(
        F.col("s.reg").alias("reg"), F.col("s.hist").alias("hist"), F.col("s.promos").alias("promos"), F.col("s.trail").alias("trail"),
        F.try_element_at("s.hist", F.lit(-1)).alias("stable"), F.try_element_at("s.reg", F.lit(-1)).alias("latest"),
    )


# What a stored version needs before it may score.
ARTIFACTS = ["classifier", "regressor", "scaler", "encoders", "feature_list", "class_names", "feature_config"]


def _switch(acc, e):
    action, v = e["action"], e["model_version"]
    known = F.coalesce(F.array_contains(acc["reg"], v), F.lit(False))
    first = (action == "register") & v.isNotNull() & (F.size(acc["reg"]) == 0)
    target = F.when(action == "promote", v).otherwise(F.try_element_at(acc["hist"], F.lit(-2)))
    reason = (
        F.when((action == "promote") & ~known, "unknown_version")
        .when((action == "rollback") & target.isNull(), "no_previous_version")
        .when(~F.array_contains("complete", target), "missing_artifacts")
        .otherwise("")
    )
    hist = (
        F.when(first, F.array(v))
        .when((action == "promote") & (reason == ""), F.array_append(acc["hist"], v))
        .when((action == "rollback") & (reason == ""), F.slice(acc["hist"], 1, F.size(acc["hist"]) - 1))
        .otherwise(acc["hist"])
    )
    request = F.struct(
        e["event_id"].alias("event_id"), action.alias("action"), target.alias("target_version"), reason.alias("reason"),
        F.try_element_at(acc["hist"], F.lit(-1)).alias("stable_before"), F.try_element_at(hist, F.lit(-1)).alias("stable_after"),
    )
    return F.struct(
        F.when((action == "register") & v.isNotNull(), F.array_append(acc["reg"], v)).otherwise(acc["reg"]).alias("reg"), hist.alias("hist"),
        F.when(action.isin("promote", "rollback"), F.array_append(acc["requests"], request)).otherwise(acc["requests"]).alias("requests"),
    )


def stable_changes(events: DataFrame, artifacts: DataFrame) -> DataFrame:
    """One row per promote or rollback in ``events``: what it asked for, whether it holds, and the stable version around it.

    ``artifacts`` (model_version, artifact) lists what is stored. A version that lacks any of
    ``ARTIFACTS`` never becomes stable by request, and a refused request changes nothing.
    """
    whole = artifacts.where(F.col("artifact").isin(ARTIFACTS)).groupBy("model_version").agg(F.countDistinct("artifact").alias("n"))
    complete = whole.where(F.col("n") == len(ARTIFACTS)).agg(F.collect_list("model_version").alias("complete"))
    ordered = events.agg(F.array_sort(F.collect_list(F.struct("event_id", "action", "model_version"))).alias("ev"))
    texts = F.array().cast("array<string>")
    requests = "array<struct<event_id:bigint,action:string,target_version:string,reason:string,stable_before:string,stable_after:string>>"
    zero = F.struct(texts.alias("reg"), texts.alias("hist"), F.array().cast(requests).alias("requests"))
    rows = ordered.crossJoin(complete).select(F.inline(F.aggregate("ev", zero, _switch)["requests"]))
    return rows.select("event_id", "action", "target_version", (F.col("reason") == "").alias("accepted"), "reason", "stable_before", "stable_after")


def _registered(events: DataFrame) -> DataFrame:
    return events.where((F.col("action") == "register") & F.col("model_version").isNotNull())


def registry_state(events: DataFrame) -> DataFrame:
    state = folded(events)
    regs = _registered(events)
    return regs.crossJoin(state).select(
        "model_version", F.col("event_time").alias("registered_at"),
        (F.col("model_version") == F.col("latest")).alias("is_latest"),
        F.coalesce(F.col("model_version") == F.col("stable"), F.lit(False)).alias("is_stable"),
        F.size(F.filter("promos", lambda p: p == F.col("model_version"))).alias("times_promoted"),
        "metrics",
    )


def _metric(name: str):
    return F.get_json_object(F.col("metrics"), f"$.{name}").cast("double")


def training_history(events: DataFrame) -> DataFrame:
    state = folded(events)
    regs = _registered(events).crossJoin(state.select("stable"))
    digits = F.regexp_extract("model_version", r"([0-9]+)", 1)
    num = F.when(digits != "", digits.cast("decimal(38,0)"))
    w = Window.orderBy(num.desc_nulls_last(), F.col("event_id").asc())
    return regs.select(
        "model_version", F.col("event_time").alias("registered_at"),
        _metric("n_training_rows").cast("long").alias("dataset_size"),
        F.coalesce(_metric("classifier_test_accuracy"), _metric("classifier_test_recall_macro")).alias("accuracy"),
        _metric("regressor_test_rmse_hours").alias("rmse"),
        F.when(F.col("model_version") == F.col("stable"), "Current").otherwise("Previous").alias("status"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def _average_rank(value, ascending: bool):
    """Average rank of ties (positions among non-null values), truncated; NULL for NULL values."""
    order = value.asc() if ascending else value.desc()
    nonnull = value.isNotNull()
    w = Window.partitionBy(nonnull).orderBy(order)
    ties = Window.partitionBy(nonnull, value)
    avg = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return F.when(nonnull, F.floor(avg).cast("int"))


def model_compare(events: DataFrame) -> DataFrame:
    regs = _registered(events).select(
        "model_version", "event_id",
        _metric("classifier_test_recall_macro").alias("recall"), _metric("regressor_test_mae_hours").alias("mae"),
    )
    best_c = Window.orderBy(F.col("recall").desc_nulls_last(), "event_id")
    best_r = Window.orderBy(F.col("mae").asc_nulls_last(), "event_id")
    return regs.select(
        "model_version", "recall", "mae",
        _average_rank(F.col("recall"), False).alias("recall_rank"),
        _average_rank(F.col("mae"), True).alias("mae_rank"),
        (F.col("recall").isNotNull() & (F.row_number().over(best_c) == 1)).alias("is_best_classifier"),
        (F.col("mae").isNotNull() & (F.row_number().over(best_r) == 1)).alias("is_best_regressor"),
    )


def promote_gate(events: DataFrame) -> DataFrame:
    """For each registration after the first: compare with the stable version just before it."""
    state = folded(events)
    trail = state.select(F.explode("trail").alias("t")).select("t.event_id", "t.stable_before")
    regs = _registered(events)
    first_id = regs.agg(F.min("event_id").alias("_first"))
    metrics = regs.select(
        F.col("model_version").alias("_v"), _metric("classifier_test_f1_macro").alias("_f1"), _metric("regressor_test_rmse_hours").alias("_rmse")
    )
    rows = regs.crossJoin(first_id).where(F.col("event_id") > F.col("_first")).join(trail, "event_id").select(
        "model_version", F.col("stable_before").alias("current_version"),
        _metric("classifier_test_f1_macro").alias("new_f1"), _metric("regressor_test_rmse_hours").alias("new_rmse"),
    )
    rows = rows.join(metrics, rows["current_version"] == metrics["_v"], "left").withColumnRenamed("_f1", "current_f1").withColumnRenamed("_rmse", "current_rmse")
    nf, cf, nr, cr = F.col("new_f1"), F.col("current_f1"), F.col("new_rmse"), F.col("current_rmse")
    rec = F.when(
        nf.isNotNull() & cf.isNotNull() & nr.isNotNull() & cr.isNotNull(),
        (nf >= cf) & (nr <= cr) & ((nf > cf) | (nr < cr)),
    )
    return rows.select("model_version", "current_version", "new_f1", "current_f1", "new_rmse", "current_rmse", rec.alias("recommend"))
