"""Logged model inputs of any feature list, kept as VARIANT values that can be filtered by any feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Everything up to the next NaN that isn't part of a text: JSON has no such number.
UP_TO_NAN = r'\G((?:[^"N]|"(?:[^"\\]|\\.)*+")*+)NaN'


def with_variant(audit: DataFrame, name: str = "inputs") -> DataFrame:
    """``audit`` with ``input_features`` parsed into a VARIANT column; NaN becomes null, text that isn't JSON NULL.

    ``try_variant_get(inputs, '$.<feature>', '<type>')`` then reads or filters by any feature.
    """
    return audit.withColumn(name, F.try_parse_json(F.regexp_replace("input_features", UP_TO_NAN, "$1null")))


def input_profile(logged: DataFrame) -> DataFrame:
    """Per model version and logged feature: how often it is there, and what its numbers and texts look like.

    ``logged`` has columns model_version and inputs (VARIANT). Features come from the log
    itself. n_present counts rows that have the feature, n_missing those where it is null;
    values that are neither numbers nor texts count in n_present alone.
    """
    spark = logged.sparkSession
    fields = logged.lateralJoin(spark.tvf.variant_explode(F.col("inputs").outer())).where("key IS NOT NULL")
    kind = F.schema_of_variant("value")
    typed = fields.select(
        "model_version", F.col("key").alias("feature"), (kind == "VOID").alias("missing"),
        F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get("value", "$", "double")).alias("number"),
        F.when(kind == "STRING", F.try_variant_get("value", "$", "string")).alias("text"),
    )
    # one row per different text, so that none has to be held to tell them apart
    n = F.count("*")
    by_text = typed.groupBy("model_version", "feature", "text").agg(
        n.alias("n"), F.count_if("missing").alias("missing"), F.count("number").alias("numbers"),
        F.sum("number").alias("total"), F.min("number").alias("min"), F.max("number").alias("max"))
    found = by_text.groupBy("model_version", "feature").agg(
        F.sum("n").alias("n_present"), F.sum("missing").alias("n_missing"), F.sum("numbers").alias("n_numbers"),
        (F.sum("total") / F.nullif(F.sum("numbers"), F.lit(0))).alias("mean"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.coalesce(F.sum(F.when(F.col("text").isNotNull(), F.col("n"))), F.lit(0)).alias("n_texts"), F.count("text").alias("n_categories"),
    )
    rows = logged.groupBy("model_version").agg(n.alias("n_rows"))
    return found.join(rows, "model_version").select(
        "model_version", "feature", "n_rows", "n_present", "n_missing", "n_numbers", "mean", "min", "max", "n_texts", "n_categories")
