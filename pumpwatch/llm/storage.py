"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.session import fresh_path, shared_dir


class ScratchTable:
    """A frame written once as Parquet, so that every later read sees the same rows.

    ``drop`` removes the folder; only this object knows it, and only after its last use.
    """

    def __init__(self, frame: DataFrame, name: str):
        self.spark = frame.sparkSession
        self.path = fresh_path(self.spark, "corpus", name)
        frame.write.option("compression", "zstd").parquet(self.path)
        self.frame = self.spark.read.schema(frame.schema).parquet(self.path)

    def drop(self) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def pinned(frame: DataFrame) -> DataFrame:
    """A small frame checkpointed to the shared folder: fixed rows, short lineage."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def content_key() -> Column:
    """Identifies a document by doc_id and text; only wholly repeated documents share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("second"), F.col("text")).alias("h2"))
