"""Scoring laws: keys one-to-one with the input, remaining-life rules hold whatever the model says."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pumpwatch.ml.models import Artifacts, filled_inputs
from pumpwatch.plans import models, quality, telemetry
from pumpwatch.schemas import AUDIT_COLUMNS
from pumpwatch.session import shared_path


def _band_violations(df, state: str, rul: str, fault: str):
    s, r, f = F.col(state), F.col(rul), F.col(fault)
    bad = (
        ((s == "Normal") & ~r.between(51, 500))
        | ((s == "Warning") & ~r.between(11, 50))
        | ((s == "Critical") & ~r.between(0, 10))
        | ((s == "Critical") & f.isin("Bearing_Failure", "Motor_Failure", "Seal_Failure") & (r != 0))
    )
    return df.where(bad).count()


def test_batch_scores_every_accepted_reading(spark, small_dir):
    preds = models.score_batch(spark, small_dir)
    accepted = quality.ingest_uploads(spark, small_dir)
    assert preds.count() == accepted.count()
    assert preds.select("upload_id", "row_no").distinct().count() == accepted.count()
    assert preds.join(accepted, ["upload_id", "row_no"], "left_anti").count() == 0
    assert _band_violations(preds, "failure_state_predicted", "rul_hours_predicted", "diagnosed_fault") == 0
    assert preds.where((F.col("failure_state_predicted") == "Normal") & (F.col("diagnosed_fault") != "")).count() == 0
    assert preds.where(F.col("confidence") != F.round("confidence", 4)).count() == 0


def test_latest_reading_per_pump_and_request(spark, small_dir):
    out = models.score_latest_per_asset(spark, small_dir)
    readings = quality.ingest_requests(spark, small_dir)
    assert out.count() == out.select("request_id", "asset_id").distinct().count()
    assert out.join(readings.select("request_id", "asset_id").distinct(), ["request_id", "asset_id"], "left_anti").count() == 0
    assert _band_violations(out, "failure_state", "remaining_useful_life", "diagnosed_fault") == 0
    sums = out.select(F.aggregate(F.map_values("class_probabilities"), F.lit(0.0), lambda a, b: a + b).alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-3).count() == 0
    latest = readings.groupBy("request_id", "asset_id").agg(F.max("reading_ts").alias("reading_ts"))
    assert out.join(latest, ["request_id", "asset_id", "reading_ts"], "left_anti").count() == 0


def test_plan_holds_every_pump_once_and_is_logged(spark, small_dir):
    plan = models.score_fleet(spark, small_dir)
    latest = telemetry.latest_per_asset(spark, small_dir).select("asset_id", "reading_id")
    assert plan.count() == latest.count()
    assert plan.join(latest, ["asset_id", "reading_id"], "left_anti").count() == 0
    assert _band_violations(plan, "failure_state_predicted", "rul_hours_predicted", "diagnosed_fault") == 0
    log = spark.read.parquet(shared_path(spark, "audit"))
    assert log.count() == log.select("audit_id").distinct().count() >= plan.count()
    assert set(AUDIT_COLUMNS) < set(log.columns) and log.where("inference_latency_ms IS NULL OR predicted_state IS NULL").count() == 0
    with pytest.raises(ValueError, match="not registered"):
        models.score_fleet(spark, small_dir, model_version="v999")


def test_reasons_are_the_changes_that_the_model_shows(spark, small_dir):
    rows = models.remaining_life_reasons(spark, small_dir)
    assert rows.count() == 8 * telemetry.latest_per_asset(spark, small_dir).count()
    found = sorted(rows.collect(), key=lambda r: (r.asset_id, r.rank))[:8]
    assert [r.rank for r in found] == list(range(1, 9)) and len({r.feature for r in found}) == 8
    sizes = [abs(r.contribution) for r in found]
    assert sizes == sorted(sizes, reverse=True)
    # the strongest feature of one pump by hand: predict with and without it
    last, art = models.fleet(spark, small_dir, None)
    one = filled_inputs(last.where(F.col("asset_id") == found[0].asset_id), art.features)
    without = one.withColumn(found[0].feature, F.lit(art.background[found[0].feature]))
    whole, rest = (art.regressor.transform(x).first()["rul_pred"] for x in (one, without))
    assert abs(whole - rest - found[0].contribution) < 1e-3
