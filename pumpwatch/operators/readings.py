"""Basic row operators over raw labelled telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.functions.columns import nan_to_null


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c) for c in df.columns])


def with_pump_and_time(df: DataFrame, asset_col: str = "asset_id", time_col: str = "reading_ts") -> DataFrame:
    """Rows that name a pump and a time (the filter is pushed into the scan)."""
    return df.where(F.col(asset_col).isNotNull() & F.col(time_col).isNotNull())


def one_per_reading(df: DataFrame, key: str = "reading_id") -> DataFrame:
    """One row per reading id. Re-sent rows are identical copies, so any copy serves;
    planned as a partial aggregation, so copies are merged before the shuffle."""
    return df.dropDuplicates([key])


def clean_base(raw: DataFrame) -> DataFrame:
    """Readings with pump and time, one per reading_id, NaN read as NULL (no gap filling)."""
    return one_per_reading(nan_as_null(with_pump_and_time(raw)))


def quarantine_missing_keys(raw: DataFrame) -> DataFrame:
    """Rows lacking pump or time, one per reading id, with the first failing reason."""
    bad = raw.where(F.col("asset_id").isNull() | F.col("reading_ts").isNull())
    reason = F.when(F.col("asset_id").isNull(), "missing_asset_id").otherwise("missing_timestamp")
    return one_per_reading(nan_as_null(bad)).withColumn("reason", reason)


def count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
