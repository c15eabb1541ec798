"""Recursive feature elimination: the result of a fit per round, with as few fits as that takes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pumpwatch.plans import models

FEATURES = list("abcdefgh")


@pytest.fixture(scope="module")
def rows(spark):
    numbers = [(F.xxhash64("id", F.lit(f)) % 100).cast("double").alias(f) for f in FEATURES]
    clean = (F.col("d") > 0).cast("double")
    # made-up noise: one row in eleven has the other label
    noisy = F.when(F.col("id") % 11 == 0, 1 - clean).otherwise(clean)
    return spark.range(0, 600, 1, 2).select("id", *numbers).select(
        *FEATURES, clean.alias("clean"), noisy.alias("noisy"), (F.col("b") * 10 + F.floor(F.col("g") / 50)).alias("rul_hours")).cache()


def _one_fit_per_round(data, regression):
    current, dropped, at = list(FEATURES), [], 0
    while len(current) > 2:
        at += 1
        found = models._elimination_tree(data, current, regression).featureImportances.toArray()
        least = sorted(range(len(current)), key=lambda i: (found[i], i))[: min(2, len(current) - 2)]
        dropped += [(current[i], at) for i in sorted(least, reverse=True)]
        current = [f for i, f in enumerate(current) if i not in least]
    return [(f, 0) for f in current] + dropped


@pytest.mark.parametrize(("label", "regression", "most_fits"), [("clean", False, 1), ("noisy", False, 3), ("clean", True, 3)])
def test_elimination_fits_anew_only_where_the_tree_may_change(rows, monkeypatch, label, regression, most_fits):
    data = rows.withColumn("label", F.col(label))
    expected = _one_fit_per_round(data, regression)
    fits, fit = [], models._elimination_tree
    monkeypatch.setattr(models, "_elimination_tree", lambda *args: fits.append(args) or fit(*args))
    assert models._rfe(data, FEATURES, regression, keep=2, step=2) == expected
    assert 1 <= len(fits) <= most_fits
