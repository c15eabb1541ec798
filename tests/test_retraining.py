"""Retraining: one new version per run, compared with the stable one; incomplete files are refused."""

from __future__ import annotations

import tempfile

import pytest
from pumpwatch.plans import models


def test_file_without_labels_is_refused(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="no-labels-")
    spark.read.parquet(f"{small_dir}/pump_readings.parquet").drop("failure_state").write.parquet(f"{folder}/pump_readings.parquet")
    with pytest.raises(ValueError, match="failure_state"):
        models.retrain_models(spark, folder)


@pytest.mark.parametrize("metrics, recommended", [
    ((0.9, 0.9, 10.0, 10.0), False), ((0.9, 0.9, 9.0, 10.0), True), ((0.91, 0.9, 10.0, 10.0), True), ((0.91, 0.9, 10.1, 10.0), False), ((0.9, None, 9.0, 10.0), False),
])
def test_only_a_version_better_without_loss_is_recommended(metrics, recommended):
    assert models.better(*metrics) is recommended
