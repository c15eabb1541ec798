"""Data-quality and ingest jobs (raw telemetry, uploaded files, JSON requests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.columns import is_blank
from pumpwatch.operators import profile
import logging

from pumpwatch.plans.common import AS_OF, raw_readings, source_key, write_side_output
from pumpwatch.sources import requests as req
from pumpwatch.sources import uploads as upl
from pumpwatch.sources.tables import read_table


def validate_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Training-readiness report; the ten-row preview is written beside it."""
    report, preview = profile.validation_report(raw_readings(spark, folder))
    write_side_output(spark, preview, "validation", source_key(folder), "preview")
    return report


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_report(raw_readings(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_count(raw_readings(spark, folder))


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct full rows (nulls and NaN equal), written once; the removed-row count
    (input rows - output rows) is reported in a one-row table beside it and logged."""
    raw = raw_readings(spark, folder)
    path = write_side_output(spark, raw.dropDuplicates(), "dedup", source_key(folder), "readings")
    out = spark.read.parquet(path)
    report = raw.agg(F.count(F.lit(1)).alias("n_input")).crossJoin(out.agg(F.count(F.lit(1)).alias("n_output")))
    report = report.withColumn("n_removed", F.col("n_input") - F.col("n_output"))
    report_path = write_side_output(spark, report, "dedup", source_key(folder), "report")
    removed = spark.read.parquet(report_path).first()["n_removed"]
    logging.getLogger(__name__).info("dedup_readings removed %d repeated rows", removed)
    return out


def unknown_states(spark: SparkSession, folder: str) -> DataFrame:
    return profile.unknown_states(raw_readings(spark, folder))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.range_violations(raw_readings(spark, folder))


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.schema_profile(raw_readings(spark, folder))


def non_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    return upl.non_numeric_cells(read_table(spark, folder, "reading_uploads"))


def quarantine_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return upl.quarantine_rows(read_table(spark, folder, "reading_uploads"))


def ingest_uploads(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Accepted upload readings, written with the rejected files and their reasons."""
    accepted, rejected = upl.ingest_uploads(read_table(spark, folder, "reading_uploads"), as_of)
    write_side_output(spark, rejected, "ingest", source_key(folder), "uploads_rejected")
    return spark.read.parquet(write_side_output(spark, accepted, "ingest", source_key(folder), "uploads_accepted"))


def ingest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted request readings, written with the rejected requests and their reasons."""
    accepted, rejected = req.ingest_requests(read_table(spark, folder, "reading_requests"))
    write_side_output(spark, rejected, "ingest", source_key(folder), "requests_rejected")
    return spark.read.parquet(write_side_output(spark, accepted, "ingest", source_key(folder), "requests_accepted"))


def empty_readings(spark: SparkSession, folder: str) -> DataFrame:
    return req.empty_readings(read_table(spark, folder, "reading_requests"))


def blank_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose machine model or location is missing or blank, in uploads and requests."""
    ups = read_table(spark, folder, "reading_uploads").select(
        F.lit("upload").alias("source"), F.col("upload_id").alias("source_id"), F.col("row_no").alias("position"),
        "machine_model", "location",
    )
    rqs = req.request_readings(read_table(spark, folder, "reading_requests")).select(
        F.lit("request").alias("source"), F.col("request_id").alias("source_id"), F.col("reading_no").alias("position"),
        "machine_model", "location",
    )
    both = ups.unionByName(rqs)
    long = both.select(
        "source", "source_id", "position",
        F.explode(F.array(
            F.struct(F.lit("machine_model").alias("field"), is_blank(F.col("machine_model")).alias("blank")),
            F.struct(F.lit("location").alias("field"), is_blank(F.col("location")).alias("blank")),
        )).alias("f"),
    )
    return long.where(F.col("f.blank")).select("source", "source_id", F.col("position").cast("int"), F.col("f.field").alias("field"))


# Reference SQL (DuckDB) of the checks above.
DUPLICATE_ROWS_SQL = """
SELECT count(*)::BIGINT AS n_rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pump_readings)))::BIGINT AS n_duplicates,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pump_readings))::BIGINT AS n_after
FROM pump_readings
"""

UNKNOWN_STATE_COUNTS_SQL = """
SELECT failure_state AS state, count(*)::BIGINT AS n_rows FROM pump_readings
WHERE failure_state IS NULL OR failure_state NOT IN ('Normal','Warning','Critical','Bearing_Failure','Motor_Failure','Seal_Failure')
GROUP BY failure_state
"""

MISSING_CELLS_SQL = """
WITH m AS (
  SELECT count(*) AS n_rows,
    count(*) FILTER (WHERE reading_id IS NULL) AS c1, count(*) FILTER (WHERE asset_id IS NULL) AS c2,
    count(*) FILTER (WHERE reading_ts IS NULL) AS c3, count(*) FILTER (WHERE machine_model IS NULL) AS c4,
    count(*) FILTER (WHERE location IS NULL) AS c5, count(*) FILTER (WHERE vibration_mm_s IS NULL OR isnan(vibration_mm_s)) AS c6,
    count(*) FILTER (WHERE temperature_c IS NULL OR isnan(temperature_c)) AS c7, count(*) FILTER (WHERE pressure_psi IS NULL OR isnan(pressure_psi)) AS c8,
    count(*) FILTER (WHERE flow_rate_m3_h IS NULL OR isnan(flow_rate_m3_h)) AS c9, count(*) FILTER (WHERE rul_hours IS NULL OR isnan(rul_hours)) AS c10,
    count(*) FILTER (WHERE failure_state IS NULL) AS c11, count(*) FILTER (WHERE ingested_at IS NULL) AS c12
  FROM pump_readings)
SELECT column_name, n_missing::BIGINT AS n_missing, n_rows::BIGINT AS n_rows FROM m,
  (VALUES ('reading_id', 1), ('asset_id', 2), ('reading_ts', 3), ('machine_model', 4), ('location', 5), ('vibration_mm_s', 6),
          ('temperature_c', 7), ('pressure_psi', 8), ('flow_rate_m3_h', 9), ('rul_hours', 10), ('failure_state', 11), ('ingested_at', 12), ('__total__', 0)) AS t(column_name, i),
  LATERAL (SELECT CASE i WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 WHEN 6 THEN c6 WHEN 7 THEN c7
                         WHEN 8 THEN c8 WHEN 9 THEN c9 WHEN 10 THEN c10 WHEN 11 THEN c11 WHEN 12 THEN c12
                         ELSE c1 + c2 + c3 + c4 + c5 + c6 + c7 + c8 + c9 + c10 + c11 + c12 END AS n_missing)
"""

RANGE_VIOLATIONS_SQL = """
WITH long AS (
  SELECT 'vibration_mm_s' AS column_name, 0.0 AS lo, 15.0 AS hi, vibration_mm_s AS v FROM pump_readings UNION ALL
  SELECT 'temperature_c', 40.0, 130.0, temperature_c FROM pump_readings UNION ALL
  SELECT 'pressure_psi', 80.0, 160.0, pressure_psi FROM pump_readings UNION ALL
  SELECT 'flow_rate_m3_h', 140.0, 270.0, flow_rate_m3_h FROM pump_readings)
SELECT column_name, lo, hi, count(*)::BIGINT AS n_bad, list_sort(list_distinct(list(v))) AS bad_values
FROM long WHERE v IS NOT NULL AND NOT isnan(v) AND (v < lo OR v > hi)
GROUP BY column_name, lo, hi
"""

SCHEMA_PROFILE_SQL = """
WITH t AS (SELECT * FROM pump_readings),
cols(ordinal, column_name, data_type) AS (VALUES
  (1, 'reading_id', 'bigint'), (2, 'asset_id', 'string'), (3, 'reading_ts', 'timestamp'), (4, 'machine_model', 'string'),
  (5, 'location', 'string'), (6, 'vibration_mm_s', 'double'), (7, 'temperature_c', 'double'), (8, 'pressure_psi', 'double'),
  (9, 'flow_rate_m3_h', 'double'), (10, 'rul_hours', 'double'), (11, 'failure_state', 'string'), (12, 'ingested_at', 'timestamp')),
figs AS (SELECT count(*) AS n,
  count(reading_id) AS nn1, count(DISTINCT reading_id) AS nd1, count(asset_id) AS nn2, count(DISTINCT asset_id) AS nd2,
  count(reading_ts) AS nn3, count(DISTINCT reading_ts) AS nd3, count(machine_model) AS nn4, count(DISTINCT machine_model) AS nd4,
  count(location) AS nn5, count(DISTINCT location) AS nd5, count(vibration_mm_s) AS nn6, count(DISTINCT vibration_mm_s) AS nd6,
  count(temperature_c) AS nn7, count(DISTINCT temperature_c) AS nd7, count(pressure_psi) AS nn8, count(DISTINCT pressure_psi) AS nd8,
  count(flow_rate_m3_h) AS nn9, count(DISTINCT flow_rate_m3_h) AS nd9, count(rul_hours) AS nn10, count(DISTINCT rul_hours) AS nd10,
  count(failure_state) AS nn11, count(DISTINCT failure_state) AS nd11, count(ingested_at) AS nn12, count(DISTINCT ingested_at) AS nd12 FROM t)
SELECT ordinal::INTEGER AS ordinal, column_name, data_type,
  (CASE ordinal WHEN 1 THEN nn1 WHEN 2 THEN nn2 WHEN 3 THEN nn3 WHEN 4 THEN nn4 WHEN 5 THEN nn5 WHEN 6 THEN nn6 WHEN 7 THEN nn7
     WHEN 8 THEN nn8 WHEN 9 THEN nn9 WHEN 10 THEN nn10 WHEN 11 THEN nn11 ELSE nn12 END)::BIGINT AS n_non_null,
  (CASE ordinal WHEN 1 THEN nd1 WHEN 2 THEN nd2 WHEN 3 THEN nd3 WHEN 4 THEN nd4 WHEN 5 THEN nd5 WHEN 6 THEN nd6 WHEN 7 THEN nd7
     WHEN 8 THEN nd8 WHEN 9 THEN nd9 WHEN 10 THEN nd10 WHEN 11 THEN nd11 ELSE nd12 END)::BIGINT AS n_distinct,
  1 - (CASE ordinal WHEN 1 THEN nn1 WHEN 2 THEN nn2 WHEN 3 THEN nn3 WHEN 4 THEN nn4 WHEN 5 THEN nn5 WHEN 6 THEN nn6 WHEN 7 THEN nn7
     WHEN 8 THEN nn8 WHEN 9 THEN nn9 WHEN 10 THEN nn10 WHEN 11 THEN nn11 ELSE nn12 END) / n AS null_share
FROM cols, figs
"""

_NUMERIC_CELL = "regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?')"

NON_NUMERIC_CELLS_SQL = """
WITH long AS (
  SELECT upload_id, 'vibration' AS column_name, vibration AS raw_value FROM reading_uploads UNION ALL
  SELECT upload_id, 'temperature', temperature FROM reading_uploads UNION ALL
  SELECT upload_id, 'pressure', pressure FROM reading_uploads UNION ALL
  SELECT upload_id, 'flow_rate', flow_rate FROM reading_uploads)
SELECT column_name, raw_value, count(*)::BIGINT AS n_cells, count(DISTINCT upload_id)::BIGINT AS n_uploads
FROM long WHERE raw_value IS NOT NULL AND NOT """ + _NUMERIC_CELL.format(c="raw_value") + """
GROUP BY column_name, raw_value
"""

_TS_FORM = "regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?Z?')"
_TS_NORM = ("CASE WHEN length(regexp_replace(replace(ts_text, 'T', ' '), 'Z$', '')) = 16 "
            "THEN regexp_replace(replace(ts_text, 'T', ' '), 'Z$', '') || ':00' ELSE regexp_replace(replace(ts_text, 'T', ' '), 'Z$', '') END")
_TS_PARSED = f"CASE WHEN {_TS_FORM} THEN coalesce(try_strptime({_TS_NORM}, '%Y-%m-%d %H:%M:%S.%f'), try_strptime({_TS_NORM}, '%Y-%m-%d %H:%M:%S')) END"


def _num(c: str) -> str:
    return f"CASE WHEN {_NUMERIC_CELL.format(c=c)} THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"


_UPLOAD_ROWS = f"""
typed AS (SELECT *, {_num('vibration')} AS vib, {_num('temperature')} AS tmp, {_num('pressure')} AS prs, {_num('flow_rate')} AS flw,
                 {_TS_PARSED} AS ts FROM reading_uploads),
flags AS (SELECT *, (ts_text IS NOT NULL AND ts IS NULL) AS bad_ts,
   coalesce(vib < 0 OR vib > 15, false) OR coalesce(tmp < 40 OR tmp > 130, false) OR coalesce(prs < 80 OR prs > 160, false)
     OR coalesce(flw < 140 OR flw > 270, false) AS oor,
   (vib IS NULL AND tmp IS NULL AND prs IS NULL AND flw IS NULL) AS no_ch,
   count(*) OVER (PARTITION BY upload_id) AS n_rows,
   count(*) FILTER (WHERE asset_id IS NULL) OVER (PARTITION BY upload_id) AS n_null_asset,
   count(*) FILTER (WHERE ts_text IS NULL) OVER (PARTITION BY upload_id) AS n_null_ts
   FROM typed)"""

QUARANTINED_UPLOAD_ROWS_SQL = "WITH " + _UPLOAD_ROWS + """
, r AS (SELECT upload_id, row_no, list_sort(list_filter([
    CASE WHEN asset_id IS NULL AND n_null_asset < n_rows THEN 'missing_asset_id' END,
    CASE WHEN location IS NULL THEN 'missing_location' END,
    CASE WHEN bad_ts THEN 'bad_timestamp' END,
    CASE WHEN oor THEN 'out_of_range' END,
    CASE WHEN no_ch THEN 'no_channels' END], lambda x: x IS NOT NULL)) AS reasons FROM flags)
SELECT upload_id, row_no, len(reasons) = 0 AS ok, reasons FROM r
"""

ACCEPTED_UPLOAD_READINGS_SQL = "WITH " + _UPLOAD_ROWS + """
, files AS (SELECT upload_id,
    bool_or(asset_id IS NULL) AND NOT bool_and(asset_id IS NULL) AS bad_asset, bool_or(location IS NULL) AS bad_loc,
    NOT bool_and(ts_text IS NULL) AND (bool_or(bad_ts) OR bool_or(ts_text IS NULL)) AS bad_time, bool_or(oor) AS bad_range
  FROM flags GROUP BY upload_id)
SELECT f.upload_id, f.row_no,
  CASE WHEN n_null_asset = n_rows THEN 'UNKNOWN_ASSET_' || (f.row_no - 1)::VARCHAR ELSE asset_id END AS asset_id,
  CASE WHEN n_null_ts = n_rows THEN TIMESTAMP '2026-06-30 00:00:00' - to_hours((n_rows - f.row_no)::BIGINT) ELSE ts END AS reading_ts,
  machine_model, location, vib AS vibration_mm_s, tmp AS temperature_c, prs AS pressure_psi, flw AS flow_rate_m3_h
FROM flags f JOIN files USING (upload_id)
WHERE NOT (bad_asset OR bad_loc OR bad_time OR bad_range)
"""

TRAINING_READINESS_REPORT_SQL = """
WITH t AS (SELECT * FROM pump_readings),
figs AS (SELECT count(*)::BIGINT AS n_rows,
  (count(*) FILTER (WHERE reading_id IS NULL) + count(*) FILTER (WHERE asset_id IS NULL) + count(*) FILTER (WHERE reading_ts IS NULL)
   + count(*) FILTER (WHERE machine_model IS NULL) + count(*) FILTER (WHERE location IS NULL)
   + count(*) FILTER (WHERE vibration_mm_s IS NULL OR isnan(vibration_mm_s)) + count(*) FILTER (WHERE temperature_c IS NULL OR isnan(temperature_c))
   + count(*) FILTER (WHERE pressure_psi IS NULL OR isnan(pressure_psi)) + count(*) FILTER (WHERE flow_rate_m3_h IS NULL OR isnan(flow_rate_m3_h))
   + count(*) FILTER (WHERE rul_hours IS NULL OR isnan(rul_hours)) + count(*) FILTER (WHERE failure_state IS NULL)
   + count(*) FILTER (WHERE ingested_at IS NULL))::BIGINT AS n_missing,
  coalesce(list_sort(list_distinct(list(CASE WHEN failure_state IS NULL THEN 'nan'
     WHEN failure_state NOT IN ('Normal','Warning','Critical','Bearing_Failure','Motor_Failure','Seal_Failure') THEN failure_state END))), []) AS unknown_states
  FROM t),
d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM t))
SELECT len(unknown_states) = 0 AS is_valid, n_rows, 12 AS n_cols, n_missing, (n_rows - n_distinct)::BIGINT AS n_duplicates, unknown_states,
  CASE WHEN len(unknown_states) > 0 THEN ['Unrecognized Failure_State value(s): ' || array_to_string(unknown_states, ', ')] ELSE [] END AS errors,
  list_filter([CASE WHEN n_missing > 0 THEN n_missing::VARCHAR || ' missing value(s) found across the dataset (will be imputed).' END,
               CASE WHEN n_rows - n_distinct > 0 THEN (n_rows - n_distinct)::VARCHAR || ' duplicate row(s) found (will be dropped).' END],
              lambda x: x IS NOT NULL) AS warnings
FROM figs, d
"""

_READING_JSON = ('[{"timestamp":"VARCHAR","asset_id":"VARCHAR","machine_model":"VARCHAR","location":"VARCHAR",'
                 '"vibration_mm_s":"DOUBLE","temperature_c":"DOUBLE","pressure_psi":"DOUBLE","flow_rate_m3_h":"DOUBLE"}]')

_REQUEST_READINGS = f"""
p AS (SELECT request_id, received_at,
        CASE WHEN json_valid(payload) THEN
          CASE WHEN json_type(CASE WHEN json_valid(payload) THEN payload END, '$.readings') = 'ARRAY'
               THEN from_json(json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.readings'), '{_READING_JSON}') END
        END AS readings
      FROM reading_requests),
x AS (SELECT request_id, received_at, len(readings) AS n, i::INTEGER AS reading_no, readings[i] AS r
      FROM p, LATERAL range(1, len(readings) + 1) t(i) WHERE readings IS NOT NULL)"""

_REQ_TS = ("CASE WHEN regexp_full_match(r.timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?') "
           "THEN TRY_CAST(r.timestamp AS TIMESTAMPTZ) END")

_BLANK = "({v} IS NULL OR trim({v}, ' ' || chr(9)) = '')"

ACCEPTED_REQUEST_READINGS_SQL = "WITH " + _REQUEST_READINGS + f"""
, flags AS (SELECT *,
    {_BLANK.format(v='r.machine_model')} AS blank_mm, {_BLANK.format(v='r.location')} AS blank_loc,
    (r.vibration_mm_s IS NULL AND r.temperature_c IS NULL AND r.pressure_psi IS NULL AND r.flow_rate_m3_h IS NULL) AS no_ch,
    (coalesce(r.vibration_mm_s < 0 OR r.vibration_mm_s > 15, false) OR coalesce(r.temperature_c < 40 OR r.temperature_c > 130, false)
     OR coalesce(r.pressure_psi < 80 OR r.pressure_psi > 160, false) OR coalesce(r.flow_rate_m3_h < 140 OR r.flow_rate_m3_h > 270, false)) AS oor,
    (r.timestamp IS NOT NULL AND {_REQ_TS} IS NULL) AS bad_ts
  FROM x),
ok AS (SELECT request_id FROM p WHERE readings IS NOT NULL AND len(readings) BETWEEN 1 AND 1000
       EXCEPT SELECT request_id FROM flags WHERE blank_mm OR blank_loc OR no_ch OR oor OR bad_ts)
SELECT request_id, reading_no, coalesce(r.asset_id, 'UNKNOWN_ASSET') AS asset_id,
  coalesce({_REQ_TS}, received_at - to_hours((n - reading_no)::BIGINT)) AS reading_ts,
  trim(r.machine_model) AS machine_model, trim(r.location) AS location,
  r.vibration_mm_s AS vibration_mm_s, r.temperature_c AS temperature_c, r.pressure_psi AS pressure_psi, r.flow_rate_m3_h AS flow_rate_m3_h
FROM flags WHERE request_id IN (SELECT request_id FROM ok)
"""

EMPTY_REQUEST_READINGS_SQL = "WITH " + _REQUEST_READINGS + """
SELECT request_id, reading_no, r.asset_id AS asset_id FROM x
WHERE r.vibration_mm_s IS NULL AND r.temperature_c IS NULL AND r.pressure_psi IS NULL AND r.flow_rate_m3_h IS NULL
"""

BLANK_TEXT_FIELDS_SQL = "WITH " + _REQUEST_READINGS + f"""
, u AS (SELECT 'upload' AS source, upload_id AS source_id, row_no AS position, machine_model AS mm, location AS loc FROM reading_uploads
        UNION ALL SELECT 'request', request_id, reading_no, r.machine_model, r.location FROM x)
SELECT source, source_id, position::INTEGER AS position, 'machine_model' AS field FROM u WHERE {_BLANK.format(v='mm')}
UNION ALL
SELECT source, source_id, position::INTEGER, 'location' FROM u WHERE {_BLANK.format(v='loc')}
"""
