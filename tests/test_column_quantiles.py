"""Quantiles and information of many columns at once against numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpwatch.operators import quantiles
from pumpwatch.plans import models

DECILES = [i / 10 for i in range(1, 10)]


@pytest.fixture(scope="module")
def rows(spark):
    n = F.xxhash64("id") % 100_000 / 7
    return spark.range(0, 30_000, 1, 6).select(
        n.alias("spread"), F.round(n / 5000).alias("few"), F.lit(3.0).alias("same"), (F.col("id") % 3).cast("double").alias("label"), (F.col("id") * 0.5).alias("rul_hours")
    ).persist()


def test_quantiles_are_exact_and_most_values_stay_where_they_are(rows):
    names = ["spread", "few", "same", "rul_hours"]
    data = rows.toPandas()
    found = quantiles.column_quantiles(rows, names, DECILES)
    for c in names:
        assert found[c] == pytest.approx(np.quantile(data[c], DECILES), rel=1e-14)


def test_quantiles_stay_exact_when_the_sketch_is_off(rows, monkeypatch):
    monkeypatch.setattr(quantiles, "_joined", lambda limits: [-2e9, -1e9])
    assert quantiles.column_quantiles(rows, ["spread"], [0.25])["spread"] == pytest.approx([rows.toPandas()["spread"].quantile(0.25)])


def test_no_rows_have_no_quantiles(rows):
    assert quantiles.column_quantiles(rows.limit(0), ["few"], DECILES) == {}


def test_information_of_a_feature_about_itself_and_of_a_constant(rows):
    found = models.binned_information(rows.withColumn("life", F.col("rul_hours")), ["life", "same"])["rul_information"]
    assert found["life"] == pytest.approx(np.log(10), abs=1e-3) and found["same"] == pytest.approx(0, abs=1e-12)
