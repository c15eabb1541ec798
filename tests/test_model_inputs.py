"""Fits on rows and on stored vectors."""

from __future__ import annotations

from pyspark.sql import functions as F

from pumpwatch.ml import models as mm


def _rows(spark, n, partitions):
    return spark.range(0, n, 1, partitions).select(
        (F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 11).cast("double").alias("b"),
        (F.col("id") % 7 > 3).cast("double").alias("label"), (F.col("id") % 11 * 10).cast("double").alias("rul_hours"),
    )


def test_training_points_have_few_partitions_and_all_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    points = mm.training_points(_rows(spark, 1000, 10 * cores), ["a", "b"], ["label"])
    assert points.columns == ["features", "label"] and points.count() == 1000
    assert points.rdd.getNumPartitions() == 2 * cores


def test_models_fitted_on_vectors_equal_those_fitted_on_columns(spark):
    rows, features = _rows(spark, 500, 2), ["a", "b"]
    points = mm.training_points(rows, features, ["label", "rul_hours"])
    found = []
    for train in (rows, points):
        clf, reg = mm.fit_classifier(train, features, "decision_tree"), mm.fit_regressor(train, features, "decision_tree")
        for test in (rows, points):
            found.append(sorted(map(tuple, mm.predict(clf, reg, test).select("label", "pred_class", "rul_hours", "rul_pred").collect())))
    assert all(f == found[0] for f in found)
    assert all(label == pred and life == guess for label, pred, life, guess in found[0])


def test_rows_of_one_file_are_spread_over_all_cores_in_a_fixed_order(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = _rows(spark, 1000, 1).withColumn("id", F.monotonically_increasing_id())
    points = [mm.spread_points(data, ["a", "b"], ["label", "id"], "id").withColumn("part", F.spark_partition_id()) for data in (rows, rows.orderBy(F.desc("id")))]
    sizes = [r["count"] for r in points[0].groupBy("part").count().collect()]
    assert len(sizes) == cores and sum(sizes) == 1000 and max(sizes) < 2 * min(sizes)
    assert points[0].collect() == points[1].collect()


def test_boosted_classifier_fits_its_classes_at_the_same_time(spark):
    for light in (True, False):
        assert mm.classifiers(light)["boosted_trees"].getParallelism() == 3
