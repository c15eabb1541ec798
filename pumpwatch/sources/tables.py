"""Readers for the fleet tables with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reading with the declared schema keeps types fixed whatever the writer
inferred, and lets Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when one exists."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_telemetry(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Load raw labelled telemetry from a file, format chosen by suffix (parquet, csv, json).

    CSV files carry a header; all formats are read with the declared schema.
    """
    from pumpwatch.schemas import READINGS_SCHEMA

    kind = fmt or path.rstrip("/").rsplit(".", 1)[-1].lower()
    reader = spark.read.schema(READINGS_SCHEMA)
    if kind == "csv":
        return reader.option("header", True).csv(path)
    if kind in ("json", "jsonl"):
        return reader.json(path)
    return reader.parquet(path)


def require_columns(df: DataFrame, required: list[str]) -> None:
    """Fail when required columns are missing (checked on the schema, no job)."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"Missing required column(s): {', '.join(missing)}")


# Wire (request/upload) field names -> telemetry column names.
WIRE_FIELDS = {
    "timestamp": "reading_ts",
    "Timestamp": "reading_ts",
    "Asset_ID": "asset_id",
    "Machine_Model": "machine_model",
    "Location": "location",
    "Vibration_mm_s": "vibration_mm_s",
    "Temperature_C": "temperature_c",
    "Pressure_psi": "pressure_psi",
    "Flow_Rate_m3_h": "flow_rate_m3_h",
    "RUL_Hours": "rul_hours",
    "Failure_State": "failure_state",
}


def rename_wire_fields(df: DataFrame) -> DataFrame:
    """Rename whichever wire field names are present to the telemetry column names."""
    present: dict[str, str] = {}
    for wire, column in WIRE_FIELDS.items():
        if wire in df.columns and column not in df.columns and column not in present.values():
            present[wire] = column
    return df.withColumnsRenamed(present) if present else df


def require_rows(df: DataFrame, what: str = "input") -> None:
    """Fail on empty input (one short job that stops at the first row)."""
    if df.isEmpty():
        raise ValueError(f"The {what} has no rows.")
