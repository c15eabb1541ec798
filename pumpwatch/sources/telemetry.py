"""Ingest of raw labelled telemetry into the clean readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.operators.readings import clean_base, quarantine_missing_keys
from pumpwatch.schemas import READING_COLUMNS
from pumpwatch.sources.tables import read_telemetry


def ingest_readings(spark: SparkSession, source: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Read ``source`` with the declared schema, write clean readings to ``target/readings``
    and rows lacking pump or time to ``target/quarantine``; return both as read back.

    ``target`` must be a new folder (one per run). Spark's commit protocol publishes a
    table only when its job completed, so a rerun, or a restart after a stop, into a new
    target yields exactly the tables of one clean run; nothing earlier is replaced."""
    raw = read_telemetry(spark, source)
    clean = clean_base(raw).select(*READING_COLUMNS)
    quarantine = quarantine_missing_keys(raw).select(*READING_COLUMNS, "reason")
    clean.write.parquet(f"{target}/readings")
    quarantine.write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/readings"), spark.read.parquet(f"{target}/quarantine")
