"""Jobs joining telemetry with the asset register (pump_assets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.operators.readings import count_if
from pumpwatch.plans.common import CLEAN_READINGS_SQL, clean_readings_base
from pumpwatch.sources.tables import read_table


def asset_register(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pump_assets")


def asset_register_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per pump in the register or in the readings: whether it is registered and reporting,
    its reading span, readings before commissioning, and readings whose machine model or
    site (trimmed) differ from the register.

    The register has one row per pump; it is joined to the readings before the per-pump
    aggregation (a broadcast join when AQE finds it small), so a hot pump never meets a
    shuffle join, and the aggregation combines map-side."""
    reg = asset_register(spark, folder).select(
        "asset_id", F.col("machine_model").alias("reg_model"), F.col("location").alias("reg_location"), "commissioned_at"
    )
    clean = clean_readings_base(spark, folder).select("asset_id", "reading_ts", "machine_model", "location")
    joined = clean.join(reg, "asset_id", "left")
    per_pump = joined.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts"),
        count_if(F.col("reading_ts") < F.col("commissioned_at")).alias("n_before_commissioning"),
        count_if(F.trim(F.col("machine_model")) != F.trim(F.col("reg_model"))).alias("n_model_mismatch"),
        count_if(F.trim(F.col("location")) != F.trim(F.col("reg_location"))).alias("n_location_mismatch"),
    )
    both = reg.join(per_pump, "asset_id", "full")
    return both.select(
        "asset_id",
        F.col("commissioned_at").isNotNull().alias("in_register"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        "first_ts", "last_ts", "commissioned_at",
        F.coalesce(F.col("n_before_commissioning"), F.lit(0)).cast("long").alias("n_before_commissioning"),
        F.coalesce(F.col("n_model_mismatch"), F.lit(0)).cast("long").alias("n_model_mismatch"),
        F.coalesce(F.col("n_location_mismatch"), F.lit(0)).cast("long").alias("n_location_mismatch"),
    )


def rated_flow_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered pump and UTC month: readings with a flow value, mean flow, nameplate flow,
    mean flow as a share of nameplate, and share of readings above nameplate."""
    reg = asset_register(spark, folder).select("asset_id", "rated_flow_m3_h")
    clean = clean_readings_base(spark, folder).where(F.col("flow_rate_m3_h").isNotNull())
    month = F.date_trunc("month", F.to_utc_timestamp(F.col("reading_ts"), F.current_timezone()))
    rows = clean.join(reg, "asset_id").select(
        "asset_id", F.date_format(month, "yyyy-MM").alias("month"), "flow_rate_m3_h", "rated_flow_m3_h"
    )
    agg = rows.groupBy("asset_id", "month", "rated_flow_m3_h").agg(
        F.count(F.lit(1)).alias("n"), F.avg("flow_rate_m3_h").alias("mean_flow"),
        count_if(F.col("flow_rate_m3_h") > F.col("rated_flow_m3_h")).alias("_above"),
    )
    return agg.select(
        "asset_id", "month", "n", "mean_flow", "rated_flow_m3_h",
        (F.col("mean_flow") / F.col("rated_flow_m3_h")).alias("flow_ratio"),
        (F.col("_above") / F.col("n")).alias("share_above_rated"),
    )


# Reference SQL (DuckDB).
ASSET_REGISTER_COVERAGE_SQL = "WITH clean AS (" + CLEAN_READINGS_SQL + """),
r AS (SELECT c.asset_id, c.reading_ts, c.machine_model, c.location, a.machine_model AS reg_model, a.location AS reg_location, a.commissioned_at
      FROM clean c LEFT JOIN pump_assets a USING (asset_id)),
p AS (SELECT asset_id, count(*) AS n_rows, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
             count(*) FILTER (WHERE reading_ts < commissioned_at) AS n_before_commissioning,
             count(*) FILTER (WHERE trim(machine_model) <> trim(reg_model)) AS n_model_mismatch,
             count(*) FILTER (WHERE trim(location) <> trim(reg_location)) AS n_location_mismatch
      FROM r GROUP BY asset_id)
SELECT coalesce(a.asset_id, p.asset_id) AS asset_id, a.commissioned_at IS NOT NULL AS in_register,
       coalesce(p.n_rows, 0)::BIGINT AS n_rows, p.first_ts, p.last_ts, a.commissioned_at,
       coalesce(p.n_before_commissioning, 0)::BIGINT AS n_before_commissioning,
       coalesce(p.n_model_mismatch, 0)::BIGINT AS n_model_mismatch, coalesce(p.n_location_mismatch, 0)::BIGINT AS n_location_mismatch
FROM pump_assets a FULL JOIN p ON a.asset_id = p.asset_id
"""

RATED_FLOW_DEVIATION_SQL = "WITH clean AS (" + CLEAN_READINGS_SQL + """),
r AS (SELECT c.asset_id, strftime(date_trunc('month', c.reading_ts), '%Y-%m') AS month, c.flow_rate_m3_h, a.rated_flow_m3_h
      FROM clean c JOIN pump_assets a USING (asset_id) WHERE c.flow_rate_m3_h IS NOT NULL)
SELECT asset_id, month, count(*)::BIGINT AS n, avg(flow_rate_m3_h) AS mean_flow, rated_flow_m3_h,
       avg(flow_rate_m3_h) / rated_flow_m3_h AS flow_ratio,
       count(*) FILTER (WHERE flow_rate_m3_h > rated_flow_m3_h) / count(*) AS share_above_rated
FROM r GROUP BY asset_id, month, rated_flow_m3_h
"""
