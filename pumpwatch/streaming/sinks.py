"""Stream sources and sinks: tables read as streams, and tables written one micro-batch at a time."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpwatch.session import path_exists, read_text_file, subfolders, write_text_file
from pumpwatch.sources.tables import table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which keyed state of any shape needs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def table_stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``folder``: the part files of ``<name>.parquet/``, or single files ``<name>*.parquet``.

    All waiting files form one micro-batch unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if f"{name}.parquet" in subfolders(spark, folder):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    if not path_exists(spark := df.sparkSession, f"{path}_schema.json"):
        write_text_file(spark, f"{path}_schema.json", df.withColumn("batch_id", F.lit(0).cast("long")).schema.json())
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """All batches written to ``path``; no rows (but all columns) when none had any."""
    schema = StructType.fromJson(json.loads(read_text_file(spark, f"{path}_schema.json")))
    return spark.read.schema(schema).parquet(path)


def latest_version(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row of the greatest batch_id per key (per-key top-1)."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk", "batch_id")
