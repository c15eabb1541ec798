"""Attributions from the trees' nodes against scoring every row once per feature."""

from __future__ import annotations

import numpy as np
import pytest

from pumpwatch.ml import models as mm
from pumpwatch.plans import models

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3)).round(1)
    data = [(i, *map(float, own), float((own[0] > 0) + (own[1] > own[2])), float(100 * own[2] + own[0])) for i, own in enumerate(x)]
    return spark.createDataFrame(data, "reading_id long, a double, b double, c double, label double, rul_hours double").persist()


def artifacts(rows, classifier, regressor):
    return mm.Artifacts(
        version="v1", features=NAMES, model_labels=[], baseline={}, medians={},
        classifier=mm.fit_classifier(rows, NAMES, classifier), regressor=mm.fit_regressor(rows, NAMES, regressor),
    )


@pytest.mark.parametrize("classifier, regressor", [("random_forest", "random_forest"), ("decision_tree", "boosted_trees")])
def test_attributions_equal_scoring_once_per_feature(rows, classifier, regressor):
    art, means = artifacts(rows, classifier, regressor), {"a": 0.1, "b": -0.3, "c": 0.0}
    found, plain = (
        f(rows, art, means).toPandas().sort_values(["reading_id", "feature"]).reset_index(drop=True)
        for f in (models.occlusion, models.occlusion_by_scoring)
    )
    assert len(found) == 600 * 3 and list(found.columns) == list(plain.columns) and (found.dtypes == plain.dtypes).all()
    assert (found[["reading_id", "feature", "value", "predicted_class"]] == plain[["reading_id", "feature", "value", "predicted_class"]]).all(axis=None)
    for name in ("class_attribution", "rul_attribution"):
        assert np.allclose(found[name], plain[name], atol=1e-12) and found[name].abs().max() > 0


def test_tree_models_score_no_row_once_per_feature(rows):
    art = artifacts(rows, "random_forest", "random_forest")
    plan = models.occluded_readings(rows, art, dict.fromkeys(NAMES, 0.0))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "UDF" not in plan


def test_largest_moves_need_no_shuffle_and_order_ties_by_name(spark):
    found = spark.sql("""SELECT 7L reading_id, 0 predicted_class, transform(sequence(1, 10), i -> named_struct(
        'feature', concat('f', 10 - i), 'value', double(i), 'class_attribution', if(i < 3, -0.5D, 0.1D), 'rul_attribution', 0D)) moves""")
    top = models.largest_moves(found)
    assert "Exchange" not in top._jdf.queryExecution().executedPlan().toString()
    assert [(r["rank"], r["feature"]) for r in top.orderBy("rank").collect()] == list(zip(range(1, 9), ["f8", "f9", "f0", "f1", "f2", "f3", "f4", "f5"]))
    assert {r["direction"] for r in top.where("rank < 3").collect()} == {"pushes_toward_failure"}
