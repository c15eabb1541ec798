"""Maintenance reports over scored batches (batch_predictions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.columns import format_report_time
from pumpwatch.operators import profile, rules
from pumpwatch.plans.common import AS_OF, source_key, write_side_output
from pumpwatch.sources.tables import read_table


def scored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "batch_predictions")


def replacement_schedule(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return rules.replacement_schedule(scored(spark, folder), as_of)


def batch_export(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Download table of scored batches, written as CSV with a header."""
    out = rules.batch_export(scored(spark, folder), as_of)
    path = write_side_output(spark, out, "exports", source_key(folder), "batches")
    write_side_output(spark, spark.read.parquet(path), "exports", source_key(folder), "batches_csv", fmt="csv")
    return spark.read.parquet(path)


def health_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return profile.health_crosstab(scored(spark, folder))


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rules.severity_counts(scored(spark, folder))


def fault_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = F.col("diagnosed_fault")
    return scored(spark, folder).where(f.isNotNull() & (f != "")).groupBy("diagnosed_fault").agg(F.count(F.lit(1)).alias("n"))


def format_ist(spark: SparkSession, folder: str) -> DataFrame:
    return scored(spark, folder).select("batch_id", "asset_id", "reading_ts", format_report_time(F.col("reading_ts")).alias("reading_ts_ist"))


def rul_rules(spark: SparkSession, folder: str) -> DataFrame:
    df = scored(spark, folder)
    return df.select(
        "batch_id", "asset_id", "reading_ts", "rul_hours_predicted",
        rules.rul_consistent(F.col("failure_state_predicted"), F.col("rul_hours_predicted"), F.col("diagnosed_fault")).alias("rul_consistent"),
    )


def diagnosis_text(spark: SparkSession, folder: str) -> DataFrame:
    df = scored(spark, folder)
    label, name = rules.diagnosis_text(F.col("failure_state_predicted"), F.col("diagnosed_fault"))
    return df.select("batch_id", "asset_id", "reading_ts", "failure_state_predicted", "diagnosed_fault", label.alias("diagnosis_label"), name.alias("diagnosis_name"))


def most_urgent(spark: SparkSession, folder: str) -> DataFrame:
    return rules.most_urgent(scored(spark, folder))


def site_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    return rules.site_risk_summary(scored(spark, folder))


# Reference SQL (DuckDB) of the batch reports.
FAULT_COUNTS_SQL = """
SELECT diagnosed_fault, count(*)::BIGINT AS n FROM batch_predictions
WHERE diagnosed_fault IS NOT NULL AND diagnosed_fault <> '' GROUP BY diagnosed_fault
"""

HEALTH_CROSSTAB_SQL = """
SELECT 'machine_model' AS dimension, machine_model AS value, failure_state_predicted AS state, count(*)::BIGINT AS n
FROM batch_predictions GROUP BY machine_model, failure_state_predicted
UNION ALL
SELECT 'location', location, failure_state_predicted, count(*)::BIGINT FROM batch_predictions GROUP BY location, failure_state_predicted
"""

SEVERITY_COUNTS_SQL = """
SELECT batch_id,
       count(*) FILTER (WHERE rul_hours_predicted <= 24)::BIGINT AS n_critical,
       count(*) FILTER (WHERE rul_hours_predicted > 24 AND rul_hours_predicted <= 360)::BIGINT AS n_warning,
       count(*) FILTER (WHERE rul_hours_predicted IS NULL)::BIGINT AS n_unknown,
       count(*)::BIGINT AS n_total
FROM batch_predictions GROUP BY GROUPING SETS ((batch_id), ())
"""

CONSISTENT_RUL_SQL = """
SELECT batch_id, asset_id, reading_ts, rul_hours_predicted,
  CASE WHEN rul_hours_predicted IS NULL THEN NULL
       WHEN failure_state_predicted = 'Critical' AND diagnosed_fault IN ('Bearing_Failure', 'Motor_Failure', 'Seal_Failure') THEN 0.0
       WHEN failure_state_predicted = 'Normal' THEN least(greatest(rul_hours_predicted, 51), 500)
       WHEN failure_state_predicted = 'Warning' THEN least(greatest(rul_hours_predicted, 11), 50)
       WHEN failure_state_predicted = 'Critical' THEN least(greatest(rul_hours_predicted, 0), 10)
       ELSE rul_hours_predicted END AS rul_consistent
FROM batch_predictions
"""

DIAGNOSIS_WORDING_SQL = """
WITH b AS (SELECT *, coalesce(trim(diagnosed_fault), '') AS f FROM batch_predictions)
SELECT batch_id, asset_id, reading_ts, failure_state_predicted, diagnosed_fault,
  CASE failure_state_predicted WHEN 'Normal' THEN 'Likely Condition' WHEN 'Warning' THEN 'Likely Developing Issue'
                               WHEN 'Critical' THEN 'Likely Failure' END AS diagnosis_label,
  CASE WHEN failure_state_predicted = 'Normal' THEN 'Normal Operation'
       WHEN failure_state_predicted = 'Warning' THEN CASE f WHEN 'Bearing_Failure' THEN 'Bearing Wear' WHEN 'Seal_Failure' THEN 'Seal Degradation'
                                                          WHEN 'Motor_Failure' THEN 'Motor Stress' ELSE 'Not clearly determined' END
       WHEN failure_state_predicted = 'Critical' THEN CASE WHEN f IN ('', 'Unknown_Critical_Fault') THEN 'Unknown Critical Fault'
                                                           ELSE replace(f, '_', ' ') END END AS diagnosis_name
FROM b
"""

SITE_RISK_SQL = """
SELECT location, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE rul_hours_predicted <= 24)::BIGINT AS n_critical,
       count(*) FILTER (WHERE rul_hours_predicted > 24 AND rul_hours_predicted <= 360)::BIGINT AS n_warning,
       min(rul_hours_predicted) AS min_rul,
       count(DISTINCT asset_id) FILTER (WHERE rul_hours_predicted <= 360)::BIGINT AS n_assets_at_risk,
       count(*) FILTER (WHERE failure_state_predicted = 'Critical') / count(*) AS share_predicted_critical
FROM batch_predictions GROUP BY location
"""

# Report time is India Standard Time, a fixed UTC+05:30 offset.
_IST = "strftime({ts} + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') || ' IST'"
_DUE = "TIMESTAMP '2026-06-30 00:00:00' + to_microseconds(round(rul_hours_predicted * 3600000000)::BIGINT)"

REPORT_TIME_SQL = "SELECT batch_id, asset_id, reading_ts, " + _IST.format(ts="reading_ts") + " AS reading_ts_ist FROM batch_predictions"

REPLACEMENT_SCHEDULE_SQL = """
SELECT batch_id, asset_id, machine_model, location, failure_state_predicted, confidence, rul_hours_predicted,
       """ + _IST.format(ts=_DUE) + """ AS estimated_replacement, diagnosed_fault,
       CASE WHEN rul_hours_predicted <= 24 THEN 'Immediate Replacement Required' ELSE 'Schedule Replacement Within 15 Days' END AS recommended_action
FROM batch_predictions WHERE rul_hours_predicted <= 360
"""

BATCH_EXPORT_SQL = """
WITH b AS (SELECT *, coalesce(trim(diagnosed_fault), '') AS f,
  CASE WHEN rul_hours_predicted IS NULL THEN 'unknown' WHEN rul_hours_predicted <= 24 THEN 'critical'
       WHEN rul_hours_predicted <= 360 THEN 'warning' ELSE 'normal' END AS sev FROM batch_predictions)
SELECT batch_id, asset_id, reading_ts, failure_state_predicted, confidence, rul_hours_predicted,
  CASE sev WHEN 'critical' THEN '🔴 Immediate' WHEN 'warning' THEN '🟡 15-day' WHEN 'normal' THEN '🟢 OK' ELSE '' END AS priority,
  CASE sev WHEN 'critical' THEN 'Immediate Replacement Required' WHEN 'warning' THEN 'Schedule Replacement Within 15 Days' ELSE '' END AS recommended_action,
  CASE WHEN rul_hours_predicted IS NULL THEN '' ELSE """ + _IST.format(ts=_DUE) + """ END AS estimated_replacement,
  CASE failure_state_predicted WHEN 'Normal' THEN 'Likely Condition' WHEN 'Warning' THEN 'Likely Developing Issue'
                               WHEN 'Critical' THEN 'Likely Failure' END AS diagnosis_label,
  CASE WHEN failure_state_predicted = 'Normal' THEN 'Normal Operation'
       WHEN failure_state_predicted = 'Warning' THEN CASE f WHEN 'Bearing_Failure' THEN 'Bearing Wear' WHEN 'Seal_Failure' THEN 'Seal Degradation'
                                                          WHEN 'Motor_Failure' THEN 'Motor Stress' ELSE 'Not clearly determined' END
       WHEN failure_state_predicted = 'Critical' THEN CASE WHEN f IN ('', 'Unknown_Critical_Fault') THEN 'Unknown Critical Fault'
                                                           ELSE replace(f, '_', ' ') END END AS diagnosis_name,
  model_version
FROM b
"""

MOST_URGENT_ROWS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY rul_hours_predicted ASC NULLS LAST, asset_id, reading_ts) AS rk,
                  count(*) OVER (PARTITION BY batch_id) AS n FROM batch_predictions)
SELECT batch_id, asset_id, reading_ts, rul_hours_predicted,
  CASE WHEN n > 500 THEN 'Showing the 500 most urgent of ' || format('{:,}', n) ||
       ' rows (lowest RUL first) so the table stays responsive -- every row is still included in the downloads below.' ELSE '' END AS notice
FROM r WHERE rk <= 500
"""
