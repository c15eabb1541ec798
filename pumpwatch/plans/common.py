"""Shared inputs of the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.columns import utc_literal
from pumpwatch.operators.readings import clean_base
from pumpwatch.sources.tables import read_table

# End of the drift reference period (exclusive): readings before it form the reference.
REF_END = "2026-05-31 00:00:00"
# Report time for date arithmetic when a caller gives none ("now" is a parameter).
AS_OF = "2026-06-30 00:00:00"


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pump_readings")


def clean_readings_base(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with pump and time, one per reading_id, NaN as NULL (no gap filling)."""
    return clean_base(raw_readings(spark, folder))


def reference_period(clean: DataFrame, ref_end: str = REF_END) -> DataFrame:
    return clean.where(F.col("reading_ts") < utc_literal(ref_end))


# Reference SQL (DuckDB dialect) for the clean telemetry base the reports share:
# rows with pump and time, one per reading_id, NaN read as NULL.
CLEAN_READINGS_SQL = """
SELECT DISTINCT ON (reading_id)
       reading_id, asset_id, reading_ts, machine_model, location,
       CASE WHEN isnan(vibration_mm_s) THEN NULL ELSE vibration_mm_s END AS vibration_mm_s,
       CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
       CASE WHEN isnan(pressure_psi) THEN NULL ELSE pressure_psi END AS pressure_psi,
       CASE WHEN isnan(flow_rate_m3_h) THEN NULL ELSE flow_rate_m3_h END AS flow_rate_m3_h,
       CASE WHEN isnan(rul_hours) THEN NULL ELSE rul_hours END AS rul_hours,
       failure_state, ingested_at
FROM pump_readings
WHERE asset_id IS NOT NULL AND reading_ts IS NOT NULL
"""


def source_key(folder: str) -> str:
    """A folder-safe name for the input folder (side outputs are kept per input)."""
    import re

    return re.sub(r"[^A-Za-z0-9_.-]+", "_", folder.strip("/")) or "root"


def write_side_output(spark: SparkSession, df: DataFrame, *parts: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new version folder under the shared folder and return its path.

    Every run writes its own version (nothing earlier is replaced); Spark's commit
    protocol publishes a version only when complete, so a rerun or a restart after a
    stop yields a version equal to one clean run."""
    from pumpwatch.session import fresh_path

    path = fresh_path(spark, *parts)
    if fmt == "csv":
        df.write.option("header", True).csv(path)
    else:
        df.write.parquet(path)
    return path
