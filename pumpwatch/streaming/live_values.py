"""The latest logged inputs of every model version, kept in stream state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pumpwatch.operators.audit import RECENT, audit_channel, with_inputs
from pumpwatch.schemas import AUDIT_SCHEMA, CHANNEL_DISPLAY, CHANNELS
from pumpwatch.streaming.sinks import latest_version, read_sink, rocksdb_state, table_stream, write_batch

KEPT = "ids array<long>, numbers array<double>, texts array<string>"
COLUMNS = ["audit_id", "number", "text"]


def logged_values(audit: DataFrame) -> DataFrame:
    """(model_version, feature, audit_id, number, text): every logged input that has a value."""
    nothing, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    numbers = [F.struct(F.lit(CHANNEL_DISPLAY[c]).alias("feature"), audit_channel(c).alias("number"), no_text.alias("text")) for c in CHANNELS]
    texts = [F.struct(F.lit(name).alias("feature"), nothing.alias("number"), F.col("inp")[name].alias("text")) for name in ("Machine_Model", "Location")]
    found = with_inputs(audit).select("model_version", "audit_id", F.inline(F.array(*numbers, *texts)))
    return found.where("number IS NOT NULL OR text <> ''").select("model_version", "feature", *COLUMNS)


class LatestValues(StatefulProcessor):
    """Holds the values with the greatest audit_id of one version and feature, and gives them out when they change."""

    def __init__(self, size: int):
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getValueState("kept", KEPT)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = pd.DataFrame(dict(zip(COLUMNS, self.kept.get())) if self.kept.exists() else {name: [] for name in COLUMNS})
        latest = before
        for part in rows:
            both = pd.concat([latest, part[COLUMNS]]) if len(latest) else part[COLUMNS]
            latest = both.drop_duplicates("audit_id").nlargest(self.size, "audit_id")
        if list(latest["audit_id"]) == list(before["audit_id"]):
            return
        numbers = [None if pd.isna(v) else float(v) for v in latest["number"]]
        texts = [None if pd.isna(v) else v for v in latest["text"]]
        state = ([int(i) for i in latest["audit_id"]], numbers, texts)
        self.kept.update(state)
        yield pd.DataFrame({"model_version": [key[0]], "feature": [key[1]], **{name: [own] for name, own in zip(("ids", "numbers", "texts"), state)}})

    def close(self) -> None:
        pass


def run_live_values(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None, size: int = RECENT) -> None:
    """Follow ``prediction_audit`` to the end of the log at hand; a later run goes on from ``checkpoint``."""
    values = logged_values(table_stream(spark, source, "prediction_audit", AUDIT_SCHEMA, files_per_batch))
    found = values.groupBy("model_version", "feature").transformWithStateInPandas(
        LatestValues(size), f"model_version string, feature string, {KEPT}", "update", "none")
    with rocksdb_state(spark):
        query = (
            found.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, f"{out}/values", batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    query.awaitTermination()


def live_values(spark: SparkSession, out: str) -> DataFrame:
    """(model_version, feature, audit_id, number, text): the values that the stream holds now."""
    latest = latest_version(read_sink(spark, f"{out}/values"), ["model_version", "feature"])
    each = F.inline(F.arrays_zip(F.col("ids").alias("audit_id"), F.col("numbers").alias("number"), F.col("texts").alias("text")))
    return latest.select("model_version", "feature", each).toDF("model_version", "feature", *COLUMNS)
