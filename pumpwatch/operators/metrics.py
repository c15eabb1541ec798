"""Classification and regression metrics as aggregations over (truth, prediction) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.operators.readings import count_if
from pumpwatch.schemas import HEALTH_CLASSES


def _per_label(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """tp, fp, fn, support for each label seen in truth or prediction."""
    labels = df.select(F.col(truth).alias("label")).union(df.select(F.col(pred).alias("label"))).where(F.col("label").isNotNull()).distinct()
    pairs = df.groupBy(F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    j = labels.crossJoin(F.broadcast(pairs))
    return j.groupBy("label").agg(
        F.sum(F.when((F.col("t") == F.col("label")) & (F.col("p") == F.col("label")), F.col("c")).otherwise(0)).alias("tp"),
        F.sum(F.when((F.col("t") != F.col("label")) & (F.col("p") == F.col("label")), F.col("c")).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("t") == F.col("label")) & (F.col("p") != F.col("label")), F.col("c")).otherwise(0)).alias("fn"),
        F.sum(F.when(F.col("t") == F.col("label"), F.col("c")).otherwise(0)).alias("support"),
    )


def _prf(tp, fp, fn):
    p = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    r = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    return p, r, f1


def classification_metrics(df: DataFrame, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """Accuracy and macro precision/recall/F1 (zero when undefined) over labels in truth or prediction."""
    per = _per_label(df, truth, pred)
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    macro = per.agg(F.avg(p).alias("precision_macro"), F.avg(r).alias("recall_macro"), F.avg(f1).alias("f1_macro"))
    acc = df.agg((count_if(F.col(truth) == F.col(pred)) / F.count(F.lit(1))).alias("accuracy"), F.count(F.lit(1)).alias("n"))
    return acc.crossJoin(macro).select("accuracy", "precision_macro", "recall_macro", "f1_macro", "n")


def grouped_accuracy(df: DataFrame, keys: list[str], truth: str = "truth", pred: str = "pred") -> DataFrame:
    """Accuracy and macro F1 per group, over the labels that the group's truths or predictions have."""
    pairs = df.groupBy(*keys, F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count("*").alias("c"))
    hit = F.col("t") == F.col("p")
    labels = F.explode(F.array_distinct(F.array("t", "p"))).alias("label")
    per = pairs.select(*keys, labels, hit.alias("hit"), "c").groupBy(*keys, "label").agg(
        F.sum(F.when(F.col("hit"), F.col("c")).otherwise(0)).alias("tp"), F.sum(F.when(~F.col("hit"), F.col("c")).otherwise(0)).alias("off"))
    macro = per.groupBy(*keys).agg(F.avg(2 * F.col("tp") / (2 * F.col("tp") + F.col("off"))).alias("f1_macro"))
    share = pairs.groupBy(*keys).agg((F.sum(F.when(hit, F.col("c")).otherwise(0)) / F.sum("c")).alias("accuracy"))
    return share.join(macro, keys)


def classification_report(df: DataFrame, truth: str = "truth", pred: str = "pred") -> DataFrame:
    per = _per_label(df, truth, pred)
    p, r, f1 = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    rows = per.select("label", p.alias("precision"), r.alias("recall"), f1.alias("f1"), F.col("support").cast("long"))
    n = df.agg(F.count(F.lit(1)).alias("n"), (count_if(F.col(truth) == F.col(pred)) / F.count(F.lit(1))).alias("acc"))
    summary = rows.crossJoin(n).groupBy("n", "acc").agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.col("n")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.col("n")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.col("n")).alias("wf"),
    )
    extra = summary.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.col("acc").alias("precision"), F.col("acc").alias("recall"), F.col("acc").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support")),
    )).alias("e")).select("e.*")
    return rows.unionByName(extra)


def confusion_matrix(df: DataFrame, truth: str = "truth", pred: str = "pred", labels: list[str] = HEALTH_CLASSES) -> DataFrame:
    """All label pairs with counts, row shares, recall of the true label and its support."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(t, p) for t in labels for p in labels], "true_state string, pred_state string")
    counts = df.groupBy(F.col(truth).alias("true_state"), F.col(pred).alias("pred_state")).agg(F.count(F.lit(1)).alias("n"))
    cm = grid.join(counts, ["true_state", "pred_state"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    w = Window.partitionBy("true_state")
    cm = cm.withColumn("support", F.sum("n").over(w).cast("long"))
    cm = cm.withColumn("row_share", F.when(F.col("support") > 0, F.col("n") / F.col("support")))
    cm = cm.withColumn("recall", F.max(F.when(F.col("pred_state") == F.col("true_state"), F.col("row_share"))).over(w))
    return cm.select("true_state", "pred_state", "n", "row_share", "recall", "support")


def one_vs_rest_auc(df: DataFrame, truth: str, scores: dict[str, str]) -> DataFrame:
    """ROC AUC per class from its score column (ties count one half) and the macro mean.

    Uses Spark ML's exact binary evaluator (numBins=0): scores are grouped and
    sorted with a distributed sort, so no task holds all scores."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    spark = df.sparkSession
    rows = []
    for cls, score_col in scores.items():
        score = F.col(score_col).cast("double")
        # -0.0 and 0.0 are one score (the evaluator keys doubles by bit pattern)
        score = F.when(score == 0, F.lit(0.0)).otherwise(score)
        s = df.select(score.alias("s"), (F.col(truth) == cls).cast("double").alias("y")).where(
            F.col("s").isNotNull() & F.col("y").isNotNull()
        )
        counts = s.agg(F.sum("y").alias("p"), F.count(F.lit(1)).alias("n")).first()
        n_pos = int(counts["p"] or 0)
        n_neg = int(counts["n"] or 0) - n_pos
        auc = None
        if n_pos > 0 and n_neg > 0:
            ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=0)
            auc = float(ev.evaluate(s))
        rows.append((cls, auc, n_pos, n_neg))
    aucs = [r[1] for r in rows]
    macro = sum(aucs) / len(aucs) if aucs and all(a is not None for a in aucs) else None
    rows.append(("macro", macro, None, None))
    return spark.createDataFrame(rows, "class string, auc double, n_pos bigint, n_neg bigint")


def regression_metrics(df: DataFrame, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """MAE, RMSE and R² (NULL when truth is constant)."""
    err = F.col(pred) - F.col(truth)
    return df.agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(truth)).alias("_var"),
        F.count(F.lit(1)).alias("n"),
    ).select(
        "mae", "rmse",
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n"))).alias("r2"),
        "n",
    )


def error_by_bucket(df: DataFrame, bucket: str, truth: str, pred: str, order: list[str] = HEALTH_CLASSES) -> DataFrame:
    """Absolute error mean, exact median and count per bucket in fixed order, empty buckets included."""
    spark = df.sparkSession
    wanted = spark.createDataFrame([(i + 1, b) for i, b in enumerate(order)], "position int, bucket string")
    e = df.where(F.col(bucket).isin(*order)).select(F.col(bucket).alias("bucket"), F.abs(F.col(pred) - F.col(truth)).alias("ae"))
    from pumpwatch.operators.quantiles import grouped_quantiles

    med = grouped_quantiles(e, ["bucket"], "ae", [0.5]).select("bucket", F.col("quantiles")[0].alias("median_abs_error"))
    agg = e.groupBy("bucket").agg(F.avg("ae").alias("mean_abs_error"), F.count(F.lit(1)).alias("n")).join(med, "bucket", "left")
    return wanted.join(agg, "bucket", "left").select(
        "position", "bucket", "mean_abs_error", "median_abs_error", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
