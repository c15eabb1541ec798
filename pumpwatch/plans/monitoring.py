"""Audit-log, drift and registry jobs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.functions.columns import band_code, code_band, psi_band, utc_literal
from pumpwatch.operators import audit as aud
from pumpwatch.operators import drift
from pumpwatch.operators import registry as reg
from pumpwatch.operators.daily_summary import daily_summaries, rolling_references
from pumpwatch.operators.encode import code_of, fitted_labels
from pumpwatch.operators.features import materialize
from pumpwatch.operators.logged_inputs import input_profile, with_variant
from pumpwatch.plans.common import (
    AS_OF,
    CLEAN_READINGS_SQL,
    REF_END,
    clean_readings_base,
    reference_period,
    source_key,
    write_side_output,
)
from pumpwatch.plans.quality import ACCEPTED_REQUEST_READINGS_SQL
from pumpwatch.schemas import CHANNEL_DISPLAY, CHANNELS
from pumpwatch.session import fresh_path
from pumpwatch.sources import requests as req
from pumpwatch.sources.event_log import EventLog
from pumpwatch.sources.tables import read_table


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_audit")


def registry_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_events")


def audit_recent(spark: SparkSession, folder: str, limit: int = 100, asset_id: str | None = None) -> DataFrame:
    return aud.recent(audit_log(spark, folder), limit, asset_id)


def audit_filter(spark: SparkSession, folder: str, as_of: str = AS_OF, **filters) -> DataFrame:
    return aud.explore(audit_log(spark, folder), as_of, **filters)


def live_buffer(spark: SparkSession, folder: str) -> DataFrame:
    return aud.live_buffer(audit_log(spark, folder))


def version_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return aud.version_scorecard(audit_log(spark, folder))


def latency_p95(spark: SparkSession, folder: str) -> DataFrame:
    return aud.daily_latency_p95(audit_log(spark, folder))


def bucket_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return aud.bucket_histograms(audit_log(spark, folder))


def metrics_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    checked = req.parsed_requests(read_table(spark, folder, "reading_requests")).withColumn(
        "reasons", req.request_reasons(F.col("readings"))
    )
    counts = checked.agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.sum(F.when(F.size("reasons") > 0, 1).otherwise(0)).cast("long").alias("failed_requests"),
    )
    return aud.metrics_snapshot(audit_log(spark, folder), counts)


def _reference(spark: SparkSession, folder: str, ref_end: str) -> DataFrame:
    return reference_period(clean_readings_base(spark, folder), ref_end)


def _live(spark: SparkSession, folder: str, ref_end: str) -> DataFrame:
    parsed = aud.with_inputs(audit_log(spark, folder))
    return parsed.where(F.col("logged_ts") >= utc_literal(ref_end))


def apply_version_requests(events: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Decide every promote and rollback in ``events`` by the stored ``artifacts``, and store the registry without the refused ones.

    The stored table is what ``operators.registry.folded`` reads the stable version from.
    """
    spark = events.sparkSession
    decided = reg.stable_changes(events, artifacts)
    accepted = events.join(decided.where("NOT accepted"), "event_id", "left_anti")
    write_side_output(spark, accepted, "registry", "accepted")
    return decided


REGISTRATION = "event_id long, model_version string, dataset_version string, commit_hash string"


def register_all(requests: DataFrame, writers: int = 32) -> DataFrame:
    """Register a new version for every row of ``requests`` (event_id, dataset_version, commit_hash) in an empty registry.

    Up to ``writers`` of them write at the same time. Returns what the registry then holds:
    each request with the name it got, and which version is stable and which the latest.
    """
    spark = requests.sparkSession
    log = EventLog(spark, fresh_path(spark, "registrations"))

    def register(row) -> None:
        log.append(lambda number: {**row.asDict(), "model_version": f"v{number}"})

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(register, requests.select("event_id", "dataset_version", "commit_hash").toLocalIterator()))
    name = F.col("model_version")
    return log.read(REGISTRATION).select("*", (name == "v1").alias("is_stable"), (name == f"v{log.last()}").alias("is_latest"))


def register_versions(spark: SparkSession, folder: str) -> DataFrame:
    """All registrations on record, made anew by writers at the same time."""
    return register_all(registry_events(spark, folder).where("action = 'register'"))


def version_references(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The numeric and the category references stored with the model versions."""
    stored = read_table(spark, folder, "drift_references").dropDuplicates(["model_version", "feature"])
    return stored, read_table(spark, folder, "category_references").dropDuplicates(["model_version", "feature", "category"])


def drift_by_version(live: DataFrame, live_texts: DataFrame, stored: DataFrame, categories: DataFrame) -> DataFrame:
    """Drift of live values (model_version, feature, value) and texts (.., v) from their version's own reference.

    ``ks_statistic`` isn't rounded, and ``n_reference`` counts the values it compares with.
    """
    key = F.struct("model_version", "feature").alias("feature")
    live, live_texts = live.select(key, "value"), live_texts.select(key, "v")
    # a reference meets the log only where both have the feature: shares of nothing are undefined
    numeric = stored.select(key, F.lit("numeric").alias("kind"), "bin_edges", "bin_freq", "mean", "sample").join(live.select("feature").distinct(), "feature", "left_semi")
    categorical = categories.groupBy(key).agg(F.collect_list("category").alias("categories"), F.collect_list("share").alias("frequencies"))
    sample = drift.value_counts_long(numeric.select("feature", F.explode("sample").alias("value")))
    rows = drift.numeric_drift(numeric, live.join(numeric, "feature", "left_semi"), sample).unionByName(
        drift.categorical_drift(categorical.withColumn("kind", F.lit("categorical")), live_texts.join(categorical, "feature", "left_semi"))
    ).join(numeric.select("feature", F.size("sample").alias("n_reference")), "feature", "left")
    status = psi_band(F.col("psi"))
    worst = code_band(F.max(band_code(status)).over(Window.partitionBy("feature.model_version")))
    return rows.select(
        "feature.model_version", "feature.feature", "psi", status.alias("drift_status"), "ks_statistic",
        "reference_mean", "live_mean", "n_live_samples", "new_categories", worst.alias("overall_status"), "n_reference",
    )


def model_version_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of every model version's logged inputs from the reference stored with that version.

    One row per version and feature with a reference and enough live values; a version
    without any reference gives one row that says 'unavailable'.
    """
    log = audit_log(spark, folder)
    logged = aud.with_inputs(log)
    numbers = F.array(*[F.struct(F.lit(CHANNEL_DISPLAY[c]).alias("feature"), aud.audit_channel(c).alias("value")) for c in CHANNELS])
    texts = F.array(*[F.struct(F.lit(n).alias("feature"), F.col("inp")[n].alias("v")) for n in ("Machine_Model", "Location")])
    live = logged.select("model_version", F.inline(numbers)).where("value IS NOT NULL")
    live_texts = logged.select("model_version", F.inline(texts)).where("v IS NOT NULL")
    stored, categories = version_references(spark, folder)
    report = drift_by_version(live, live_texts, stored, categories).drop("n_reference").withColumn("ks_statistic", F.round("ks_statistic", 4))
    versions = stored.select("model_version").union(categories.select("model_version")).distinct()
    without = log.join(versions, "model_version", "left_anti").groupBy("model_version").agg(F.count("*").alias("n_live_samples"))
    return report.unionByName(without.withColumn("overall_status", F.lit("unavailable")), allowMissingColumns=True)


def logged_input_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every input that the audit log holds, whatever features a model version has.

    The log is stored once more with its inputs as a VARIANT column, for filters by any feature.
    """
    stored = write_side_output(spark, with_variant(audit_log(spark, folder)).drop("input_features"), "logged_inputs", source_key(folder))
    return input_profile(spark.read.parquet(stored))


def safe_encode(spark: SparkSession, folder: str, ref_end: str = REF_END) -> DataFrame:
    """Codes fitted on reference telemetry applied to logged inputs; unknown or missing -> 0."""
    ref = _reference(spark, folder, ref_end)
    models = fitted_labels(ref, "machine_model")
    sites = fitted_labels(ref, "location")
    parsed = aud.with_inputs(audit_log(spark, folder))
    mm, loc = F.col("inp.Machine_Model"), F.col("inp.Location")
    mm_code, loc_code = code_of(mm, models), code_of(loc, sites)
    unknown = F.array_sort(F.filter(F.array(
        F.when(mm.isNotNull() & mm_code.isNull(), F.concat(F.lit("machine_model="), mm)),
        F.when(loc.isNotNull() & loc_code.isNull(), F.concat(F.lit("location="), loc)),
    ), lambda x: x.isNotNull()))
    return parsed.select(
        "audit_id", F.coalesce(mm_code, F.lit(0)).alias("machine_model_code"), F.coalesce(loc_code, F.lit(0)).alias("location_code"),
        unknown.alias("unknown_values"),
    )


def new_categories(spark: SparkSession, folder: str, ref_end: str = REF_END) -> DataFrame:
    ref = _reference(spark, folder, ref_end)
    ref_vals = ref.select(F.explode(F.array(
        F.struct(F.lit("machine_model").alias("column_name"), F.col("machine_model").alias("value")),
        F.struct(F.lit("location").alias("column_name"), F.col("location").alias("value")),
    )).alias("kv")).select("kv.*").where(F.col("value").isNotNull()).distinct()
    live = _live(spark, folder, ref_end).select("logged_ts", F.explode(F.array(
        F.struct(F.lit("machine_model").alias("column_name"), F.col("inp.Machine_Model").alias("value")),
        F.struct(F.lit("location").alias("column_name"), F.col("inp.Location").alias("value")),
    )).alias("kv")).select("logged_ts", "kv.*").where(F.col("value").isNotNull())
    return live.join(ref_vals, ["column_name", "value"], "left_anti").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_live"), F.min("logged_ts").alias("first_seen")
    )


def build_drift_reference(spark: SparkSession, folder: str, ref_end: str = REF_END) -> DataFrame:
    """Drift reference of the reference period, stored for the models trained on this input."""
    ref = drift.drift_reference(_reference(spark, folder, ref_end))
    return spark.read.parquet(write_side_output(spark, ref, "drift_reference", source_key(folder)))


def rolling_drift_reference(spark: SparkSession, folder: str) -> DataFrame:
    """For every day, the drift reference of the 30 days that end with it, from stored daily summaries alone."""
    stored = write_side_output(spark, daily_summaries(clean_readings_base(spark, folder)), "daily_summaries", source_key(folder))
    return rolling_references(spark.read.parquet(stored))


def drift_report(spark: SparkSession, folder: str, ref_end: str = REF_END) -> DataFrame:
    from pumpwatch.operators.profile import long_channels

    ref = _reference(spark, folder, ref_end)
    ref_long = long_channels(ref).withColumnRenamed("column_name", "feature")
    # the compact (feature, value, count) table feeds quantiles, shares, moments and KS: write it once
    ref_counts = materialize(drift.value_counts_long(ref_long))
    reference = materialize(drift.numeric_reference_from_counts(ref_counts).unionByName(drift.categorical_reference(ref)))
    live = _live(spark, folder, ref_end)
    live = materialize(live.select("inp"))
    live_long = live.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), aud.audit_channel(c).alias("value")) for c in CHANNELS])).alias("kv")
    ).select("kv.*").where(F.col("value").isNotNull())
    live_cat = live.select(F.explode(F.array(
        F.struct(F.lit("machine_model").alias("feature"), F.col("inp.Machine_Model").alias("v")),
        F.struct(F.lit("location").alias("feature"), F.col("inp.Location").alias("v")),
    )).alias("kv")).select("kv.*").where(F.col("v").isNotNull())
    rows = drift.numeric_drift(reference, live_long, ref_counts).unionByName(drift.categorical_drift(reference, live_cat))
    out = drift.with_status(rows)
    return out.select(
        "feature", "kind", "psi", "drift_status", "ks_statistic", "reference_mean", "live_mean", "n_live_samples",
        "new_categories", "overall_status",
    )


def prediction_drift(spark: SparkSession, folder: str, ref_end: str = REF_END) -> DataFrame:
    return drift.prediction_drift(aud.with_inputs(audit_log(spark, folder)), ref_end)


def registry_state(spark: SparkSession, folder: str) -> DataFrame:
    return reg.registry_state(registry_events(spark, folder))


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    return reg.training_history(registry_events(spark, folder))


def model_compare(spark: SparkSession, folder: str) -> DataFrame:
    return reg.model_compare(registry_events(spark, folder))


def promote_gate(spark: SparkSession, folder: str) -> DataFrame:
    return reg.promote_gate(registry_events(spark, folder))


# Reference SQL (DuckDB) of the monitoring jobs.
LOGGED_TS_SQL = ("CASE WHEN regexp_full_match(logged_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?([+]00:00)?') "
              "THEN coalesce(try_strptime(regexp_replace(replace(logged_at, 'T', ' '), '[+]00:00$', ''), '%Y-%m-%d %H:%M:%S.%f'), "
              "try_strptime(regexp_replace(replace(logged_at, 'T', ' '), '[+]00:00$', ''), '%Y-%m-%d %H:%M:%S')) END")


def _exclusive_p95(values: str) -> str:
    n = f"len({values})"
    pos = f"(0.95 * ({n} + 1))"
    j = f"least(greatest(floor({pos})::BIGINT, 1), {n} - 1)"
    return f"({values}[{j}] + ({values}[{j} + 1] - {values}[{j}]) * ({pos} - {j}))"


VERSION_SCORECARD_SQL = """
WITH g AS (SELECT model_version, count(*) AS n,
  count(*) FILTER (WHERE predicted_state = 'Normal') / count(*) AS share_normal,
  count(*) FILTER (WHERE predicted_state = 'Warning') / count(*) AS share_warning,
  count(*) FILTER (WHERE predicted_state = 'Critical') / count(*) AS share_critical,
  avg(confidence) AS mean_confidence, avg(inference_latency_ms) AS mean_latency_ms,
  list_sort(list(inference_latency_ms)) AS xs FROM prediction_audit GROUP BY model_version)
SELECT model_version, n::BIGINT AS n, share_normal, share_warning, share_critical, mean_confidence, mean_latency_ms,
  CASE WHEN n >= 20 THEN """ + _exclusive_p95("xs") + """ END AS p95_latency_ms
FROM g
"""

DAILY_LATENCY_P95_SQL = """
WITH p AS (SELECT *, """ + LOGGED_TS_SQL + """ AS ts FROM prediction_audit),
r AS (SELECT ts::DATE AS day, inference_latency_ms, row_number() OVER (PARTITION BY ts::DATE ORDER BY audit_id DESC) AS rk FROM p WHERE ts IS NOT NULL),
g AS (SELECT day, count(*) AS n, list_sort(list(inference_latency_ms)) AS xs FROM r WHERE rk <= 500 GROUP BY day)
SELECT day, n::BIGINT AS n, CASE WHEN n >= 20 THEN round(""" + _exclusive_p95("xs") + """, 2) END AS p95_latency_ms FROM g
"""

LATENCY_CONFIDENCE_BUCKETS_SQL = """
WITH lat(i, le, b) AS (VALUES (0, '0.005', 0.005), (1, '0.01', 0.01), (2, '0.025', 0.025), (3, '0.05', 0.05), (4, '0.1', 0.1),
        (5, '0.25', 0.25), (6, '0.5', 0.5), (7, '1', 1.0), (8, '2.5', 2.5), (9, '5', 5.0), (10, '+Inf', 'inf'::DOUBLE)),
conf(i, le, b) AS (VALUES (0, '0.5', 0.5), (1, '0.6', 0.6), (2, '0.7', 0.7), (3, '0.8', 0.8), (4, '0.9', 0.9), (5, '0.95', 0.95),
        (6, '0.99', 0.99), (7, '1.0', 1.0), (8, '+Inf', 'inf'::DOUBLE)),
lv AS (SELECT inference_latency_ms / 1000.0 AS v FROM prediction_audit WHERE inference_latency_ms IS NOT NULL),
cv AS (SELECT confidence AS v FROM prediction_audit WHERE confidence IS NOT NULL)
SELECT 'latency_seconds' AS metric, le, (SELECT count(*) FROM lv WHERE v <= b)::BIGINT AS count_le,
       (SELECT sum(v) FROM lv) AS total_sum, (SELECT count(*) FROM lv)::BIGINT AS total_count FROM lat
UNION ALL
SELECT 'confidence', le, (SELECT count(*) FROM cv WHERE v <= b)::BIGINT, (SELECT sum(v) FROM cv), (SELECT count(*) FROM cv)::BIGINT FROM conf
"""

RECENT_AUDIT_SQL = """
SELECT *, (SELECT count(*) FROM prediction_audit)::BIGINT AS total FROM prediction_audit ORDER BY audit_id DESC LIMIT 100
"""

PREDICTION_MIX_DRIFT_SQL = """
WITH p AS (SELECT *, """ + LOGGED_TS_SQL + """ AS ts FROM prediction_audit),
r AS (SELECT *, ts >= TIMESTAMP '2026-05-31 00:00:00' AS live FROM p WHERE predicted_class IS NOT NULL AND ts IS NOT NULL),
per AS (SELECT live, count(*) AS n, avg(confidence) AS conf, avg(rul_hours) AS rul FROM r GROUP BY live),
mix AS (SELECT predicted_class, count(*) FILTER (WHERE live) AS lc, count(*) FILTER (WHERE NOT live) AS rc FROM r GROUP BY predicted_class),
ln AS (SELECT * FROM per WHERE live), rn AS (SELECT * FROM per WHERE NOT live),
psi AS (SELECT sum((greatest(lc / (SELECT n FROM ln), 1e-6) - greatest(coalesce(rc / (SELECT n FROM rn), 0), 1e-6))
                   * ln(greatest(lc / (SELECT n FROM ln), 1e-6) / greatest(coalesce(rc / (SELECT n FROM rn), 0), 1e-6))) AS psi FROM mix)
SELECT round(psi, 4) AS psi,
       CASE WHEN round(psi, 4) >= 0.25 THEN 'significant' WHEN round(psi, 4) >= 0.10 THEN 'moderate' ELSE 'none' END AS drift_status,
       round((SELECT conf FROM rn), 4) AS reference_mean_confidence, round((SELECT conf FROM ln), 4) AS live_mean_confidence,
       round((SELECT rul FROM rn), 2) AS reference_mean_rul, round((SELECT rul FROM ln), 2) AS live_mean_rul,
       (SELECT n FROM ln)::BIGINT AS n_live
FROM psi WHERE (SELECT n FROM ln) >= 50
"""

MODEL_RANKING_SQL = """
WITH r AS (SELECT model_version, event_id,
    TRY_CAST(json_extract_string(metrics, '$.classifier_test_recall_macro') AS DOUBLE) AS recall,
    TRY_CAST(json_extract_string(metrics, '$.regressor_test_mae_hours') AS DOUBLE) AS mae
  FROM registry_events WHERE action = 'register' AND model_version IS NOT NULL)
SELECT model_version, recall, mae,
  CASE WHEN recall IS NOT NULL THEN floor(rank() OVER (PARTITION BY recall IS NULL ORDER BY recall DESC)
       + (count(*) OVER (PARTITION BY recall IS NULL, recall) - 1) / 2.0)::INTEGER END AS recall_rank,
  CASE WHEN mae IS NOT NULL THEN floor(rank() OVER (PARTITION BY mae IS NULL ORDER BY mae)
       + (count(*) OVER (PARTITION BY mae IS NULL, mae) - 1) / 2.0)::INTEGER END AS mae_rank,
  recall IS NOT NULL AND row_number() OVER (ORDER BY recall DESC NULLS LAST, event_id) = 1 AS is_best_classifier,
  mae IS NOT NULL AND row_number() OVER (ORDER BY mae ASC NULLS LAST, event_id) = 1 AS is_best_regressor
FROM r
"""

# Registry state as a recursive fold over the events in order.
_REGISTRY_FOLD = """
WITH RECURSIVE ev AS (SELECT row_number() OVER (ORDER BY event_id) AS i, * FROM registry_events),
fold(i, event_id, stable_before, reg, hist, promos) AS (
  SELECT 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::VARCHAR[], []::VARCHAR[], []::VARCHAR[]
  UNION ALL
  SELECT e.i, e.event_id, f.hist[len(f.hist)],
    CASE WHEN e.action = 'register' AND e.model_version IS NOT NULL THEN list_append(f.reg, e.model_version) ELSE f.reg END,
    CASE WHEN e.action = 'register' AND e.model_version IS NOT NULL AND len(f.reg) = 0 THEN [e.model_version]
         WHEN e.action = 'promote' AND e.model_version IS NOT NULL AND list_contains(f.reg, e.model_version) THEN list_append(f.hist, e.model_version)
         WHEN e.action = 'rollback' AND len(f.hist) >= 2 THEN f.hist[1:len(f.hist) - 1]
         ELSE f.hist END,
    CASE WHEN (e.action = 'register' AND e.model_version IS NOT NULL AND len(f.reg) = 0)
           OR (e.action = 'promote' AND e.model_version IS NOT NULL AND list_contains(f.reg, e.model_version))
         THEN list_append(f.promos, e.model_version) ELSE f.promos END
  FROM fold f JOIN ev e ON e.i = f.i + 1),
final AS (SELECT reg, hist, promos, hist[len(hist)] AS stable, reg[len(reg)] AS latest FROM fold ORDER BY i DESC LIMIT 1),
regs AS (SELECT * FROM registry_events WHERE action = 'register' AND model_version IS NOT NULL)
"""

REGISTRY_STATE_SQL = _REGISTRY_FOLD + """
SELECT model_version, event_time AS registered_at, model_version = latest AS is_latest, coalesce(model_version = stable, false) AS is_stable,
       len(list_filter(promos, lambda p: p = model_version))::INTEGER AS times_promoted, metrics
FROM regs, final
"""

TRAINING_HISTORY_SQL = _REGISTRY_FOLD + """
SELECT model_version, event_time AS registered_at,
  TRY_CAST(json_extract_string(metrics, '$.n_training_rows') AS BIGINT) AS dataset_size,
  coalesce(TRY_CAST(json_extract_string(metrics, '$.classifier_test_accuracy') AS DOUBLE),
           TRY_CAST(json_extract_string(metrics, '$.classifier_test_recall_macro') AS DOUBLE)) AS accuracy,
  TRY_CAST(json_extract_string(metrics, '$.regressor_test_rmse_hours') AS DOUBLE) AS rmse,
  CASE WHEN model_version = stable THEN 'Current' ELSE 'Previous' END AS status,
  row_number() OVER (ORDER BY TRY_CAST(nullif(regexp_extract(model_version, '([0-9]+)', 1), '') AS DECIMAL(38, 0)) DESC NULLS LAST, event_id)::INTEGER AS position
FROM regs, final
"""

PROMOTION_GATE_SQL = _REGISTRY_FOLD + """
, m AS (SELECT model_version AS v, TRY_CAST(json_extract_string(metrics, '$.classifier_test_f1_macro') AS DOUBLE) AS f1,
               TRY_CAST(json_extract_string(metrics, '$.regressor_test_rmse_hours') AS DOUBLE) AS rmse FROM regs)
SELECT r.model_version, f.stable_before AS current_version, n.f1 AS new_f1, c.f1 AS current_f1, n.rmse AS new_rmse, c.rmse AS current_rmse,
  CASE WHEN n.f1 IS NOT NULL AND c.f1 IS NOT NULL AND n.rmse IS NOT NULL AND c.rmse IS NOT NULL
       THEN n.f1 >= c.f1 AND n.rmse <= c.rmse AND (n.f1 > c.f1 OR n.rmse < c.rmse) END AS recommend
FROM regs r JOIN fold f ON f.event_id = r.event_id JOIN m n ON n.v = r.model_version LEFT JOIN m c ON c.v = f.stable_before
WHERE r.event_id > (SELECT min(event_id) FROM regs)
"""


def _logged_channel(key: str) -> str:
    """A logged channel value from the input_features text (NaN and null read as NULL)."""
    raw = f"TRY_CAST(regexp_extract(input_features, '\"{key}\": *([^,}} ]+)', 1) AS DOUBLE)"
    return f"CASE WHEN isnan({raw}) THEN NULL ELSE {raw} END"


def _logged_text(key: str) -> str:
    return (f"CASE WHEN regexp_matches(input_features, '\"{key}\": *\"') "
            f"THEN regexp_extract(input_features, '\"{key}\": *\"([^\"]*)\"', 1) END")


LIVE_BUFFER_SQL = """
WITH long AS (
  SELECT 'vibration_mm_s' AS feature, audit_id, """ + _logged_channel("Vibration_mm_s") + """ AS value FROM prediction_audit UNION ALL
  SELECT 'temperature_c', audit_id, """ + _logged_channel("Temperature_C") + """ FROM prediction_audit UNION ALL
  SELECT 'pressure_psi', audit_id, """ + _logged_channel("Pressure_psi") + """ FROM prediction_audit UNION ALL
  SELECT 'flow_rate_m3_h', audit_id, """ + _logged_channel("Flow_Rate_m3_h") + """ FROM prediction_audit),
r AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY audit_id DESC) AS recency FROM long WHERE value IS NOT NULL)
SELECT feature, audit_id, value, recency::INTEGER AS recency FROM r WHERE recency <= 500
"""

_REFERENCE_VALUES = """
ref AS (SELECT DISTINCT 'machine_model' AS column_name, machine_model AS value FROM pump_readings
        WHERE asset_id IS NOT NULL AND reading_ts IS NOT NULL AND reading_ts < TIMESTAMP '2026-05-31 00:00:00' AND machine_model IS NOT NULL
        UNION SELECT DISTINCT 'location', location FROM pump_readings
        WHERE asset_id IS NOT NULL AND reading_ts IS NOT NULL AND reading_ts < TIMESTAMP '2026-05-31 00:00:00' AND location IS NOT NULL)
"""

NEW_CATEGORIES_SQL = "WITH " + _REFERENCE_VALUES + """
, live AS (SELECT """ + LOGGED_TS_SQL + """ AS ts, """ + _logged_text("Machine_Model") + """ AS mm, """ + _logged_text("Location") + """ AS loc FROM prediction_audit),
l AS (SELECT 'machine_model' AS column_name, mm AS value, ts FROM live WHERE ts >= TIMESTAMP '2026-05-31 00:00:00' AND mm IS NOT NULL
      UNION ALL SELECT 'location', loc, ts FROM live WHERE ts >= TIMESTAMP '2026-05-31 00:00:00' AND loc IS NOT NULL)
SELECT column_name, value, count(*)::BIGINT AS n_live, min(ts) AS first_seen FROM l
WHERE (column_name, value) NOT IN (SELECT (column_name, value) FROM ref)
GROUP BY column_name, value
"""

REFERENCE_CODES_SQL = "WITH " + _REFERENCE_VALUES + """
, codes AS (SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code FROM ref),
a AS (SELECT audit_id, """ + _logged_text("Machine_Model") + """ AS mm, """ + _logged_text("Location") + """ AS loc FROM prediction_audit)
SELECT a.audit_id, coalesce(m.code, 0) AS machine_model_code, coalesce(l.code, 0) AS location_code,
  list_sort(list_filter([CASE WHEN a.mm IS NOT NULL AND m.code IS NULL THEN 'machine_model=' || a.mm END,
                         CASE WHEN a.loc IS NOT NULL AND l.code IS NULL THEN 'location=' || a.loc END], lambda x: x IS NOT NULL)) AS unknown_values
FROM a LEFT JOIN codes m ON m.column_name = 'machine_model' AND m.value = a.mm
       LEFT JOIN codes l ON l.column_name = 'location' AND l.value = a.loc
"""

AUDIT_EXPLORER_SQL = """
WITH p AS (SELECT *, """ + LOGGED_TS_SQL + """ AS ts FROM prediction_audit)
SELECT audit_id, logged_at, asset_id, input_features, predicted_class, predicted_state, confidence, rul_hours, model_version, inference_latency_ms,
  coalesce(""" + _logged_text("Machine_Model") + """, '') AS machine_model, coalesce(""" + _logged_text("Location") + """, '') AS location,
  CASE WHEN ts IS NULL THEN logged_at ELSE strftime(ts + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') || ' IST' END AS logged_at_ist,
  CASE WHEN rul_hours IS NULL THEN '' ELSE strftime(TIMESTAMP '2026-06-30 00:00:00' + to_microseconds(round(rul_hours * 3600000000)::BIGINT)
       + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') || ' IST' END AS estimated_replacement
FROM p
"""

SERVICE_SNAPSHOT_SQL = """
WITH acc AS (""" + ACCEPTED_REQUEST_READINGS_SQL + """),
req AS (SELECT count(*) AS total, count(*) FILTER (WHERE request_id NOT IN (SELECT request_id FROM acc)) AS failed FROM reading_requests),
lat AS (SELECT avg(inference_latency_ms) AS avg_lat, list_sort(list(inference_latency_ms)) AS xs
        FROM (SELECT inference_latency_ms FROM prediction_audit ORDER BY audit_id DESC LIMIT 500)),
conf AS (SELECT avg(confidence) AS avg_conf FROM (SELECT confidence FROM prediction_audit WHERE confidence IS NOT NULL ORDER BY audit_id DESC LIMIT 500))
SELECT total::BIGINT AS total_requests, failed::BIGINT AS failed_requests,
  CASE WHEN total > 0 THEN round(failed / total, 4) ELSE 0.0 END AS failure_rate,
  (SELECT count(*) FROM prediction_audit)::BIGINT AS prediction_count, round(avg_lat, 2) AS avg_latency_ms,
  CASE WHEN len(xs) >= 20 THEN round(""" + _exclusive_p95("xs") + """, 2) END AS p95_latency_ms,
  round(avg_conf, 4) AS avg_confidence
FROM req, lat, conf
"""

_REF_CLEAN = ("WITH clean AS (" + CLEAN_READINGS_SQL + "),\n"
              "ref AS (SELECT * FROM clean WHERE reading_ts < TIMESTAMP '2026-05-31 00:00:00'),\n"
              "rl AS (SELECT * FROM (" + " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS v FROM ref" for c in CHANNELS) + ") WHERE v IS NOT NULL),\n"
              "q AS (SELECT feature, list_sort(list_distinct(quantile_cont(v, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]))) AS d, min(v) AS lo, max(v) AS hi,\n"
              "             count(*) AS n, avg(v) AS mean, stddev_pop(v) AS std FROM rl GROUP BY feature),\n"
              "e AS (SELECT *, CASE WHEN len(d) >= 2 THEN d ELSE [lo, hi + 1e-9] END AS edges FROM q),\n"
              "rb AS (SELECT rl.feature, least(len(list_filter(edges, lambda x: x <= v)) - 1, len(edges) - 2) AS b FROM rl JOIN e USING (feature)),\n"
              "rs AS (SELECT e.feature, g.b, (SELECT count(*) FROM rb WHERE rb.feature = e.feature AND rb.b = g.b) / e.n AS r\n"
              "       FROM e, LATERAL range(0, len(e.edges) - 1) g(b)),\n"
              "cats AS (SELECT 'machine_model' AS feature, machine_model AS v FROM ref WHERE machine_model IS NOT NULL\n"
              "         UNION ALL SELECT 'location', location FROM ref WHERE location IS NOT NULL),\n"
              "cs AS (SELECT feature, v, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS f, sum(count(*)) OVER (PARTITION BY feature) AS n\n"
              "       FROM cats GROUP BY feature, v)\n")

DRIFT_REFERENCE_SQL = _REF_CLEAN + """
SELECT e.feature, 'numeric' AS kind, edges AS bin_edges, (SELECT list(r ORDER BY b) FROM rs WHERE rs.feature = e.feature) AS bin_freq,
       mean, std, n::BIGINT AS n, NULL::VARCHAR[] AS categories, NULL::DOUBLE[] AS frequencies
FROM e
UNION ALL
SELECT feature, 'categorical', NULL::DOUBLE[], NULL::DOUBLE[], NULL::DOUBLE, NULL::DOUBLE, max(n)::BIGINT,
       list(v ORDER BY v), list(f ORDER BY v)
FROM cs GROUP BY feature
"""

DRIFT_REPORT_SQL = _REF_CLEAN + """
, live AS (SELECT *, """ + LOGGED_TS_SQL + """ AS ts FROM prediction_audit),
lv AS (SELECT * FROM live WHERE ts >= TIMESTAMP '2026-05-31 00:00:00'),
ll AS (SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, " + _logged_channel(k) + " AS v FROM lv"
    for c, k in [("vibration_mm_s", "Vibration_mm_s"), ("temperature_c", "Temperature_C"), ("pressure_psi", "Pressure_psi"), ("flow_rate_m3_h", "Flow_Rate_m3_h")]
) + """) WHERE v IS NOT NULL),
ln_ AS (SELECT feature, count(*) AS n, avg(v) AS mean FROM ll GROUP BY feature HAVING count(*) >= 50),
lb AS (SELECT ll.feature, least(len(list_filter(edges, lambda x: x <= least(greatest(v, edges[1]), edges[len(edges)]))) - 1, len(edges) - 2) AS b
       FROM ll JOIN e USING (feature)),
lc AS (SELECT feature, b, count(*) AS c FROM lb GROUP BY ALL),
npsi AS (SELECT ln_.feature, sum((greatest(coalesce(lc.c, 0) / ln_.n, 1e-6) - greatest(rs.r, 1e-6))
                                 * ln(greatest(coalesce(lc.c, 0) / ln_.n, 1e-6) / greatest(rs.r, 1e-6))) AS psi
         FROM ln_ JOIN rs ON rs.feature = ln_.feature LEFT JOIN lc ON lc.feature = rs.feature AND lc.b = rs.b GROUP BY ln_.feature),
vals AS (SELECT feature, v, 1 AS a, 0 AS l FROM rl UNION ALL SELECT feature, v, 0, 1 FROM ll),
vc AS (SELECT feature, v, sum(a) AS ca, sum(l) AS cl FROM vals GROUP BY feature, v),
cdf AS (SELECT feature, sum(ca) OVER w / sum(ca) OVER (PARTITION BY feature) AS fa, sum(cl) OVER w / sum(cl) OVER (PARTITION BY feature) AS fl
        FROM vc WINDOW w AS (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ks AS (SELECT feature, max(abs(fa - fl)) AS ks FROM cdf GROUP BY feature),
num AS (SELECT ln_.feature, 'numeric' AS kind, round(npsi.psi, 4) AS psi, ks.ks AS ks_statistic, round(e.mean, 3) AS reference_mean,
               round(ln_.mean, 3) AS live_mean, ln_.n::BIGINT AS n_live_samples, NULL::VARCHAR[] AS new_categories
        FROM ln_ JOIN npsi USING (feature) JOIN ks USING (feature) JOIN e USING (feature)),
lcat AS (SELECT 'machine_model' AS feature, """ + _logged_text("Machine_Model") + """ AS v FROM lv
         UNION ALL SELECT 'location', """ + _logged_text("Location") + """ FROM lv),
lcc AS (SELECT feature, v, count(*) AS c FROM lcat WHERE v IS NOT NULL GROUP BY ALL),
lct AS (SELECT feature, sum(c) AS n FROM lcc GROUP BY feature HAVING sum(c) >= 50),
u AS (SELECT coalesce(a.feature, b.feature) AS feature, coalesce(a.v, b.v) AS v, a.f AS r, b.c AS c
      FROM cs a FULL JOIN lcc b ON a.feature = b.feature AND a.v = b.v),
cat AS (SELECT u.feature, 'categorical' AS kind,
          round(sum((greatest(coalesce(c, 0) / lct.n, 1e-6) - greatest(coalesce(r, 0), 1e-6)) * ln(greatest(coalesce(c, 0) / lct.n, 1e-6) / greatest(coalesce(r, 0), 1e-6))), 4) AS psi,
          NULL::DOUBLE AS ks_statistic, NULL::DOUBLE AS reference_mean, NULL::DOUBLE AS live_mean, lct.n::BIGINT AS n_live_samples,
          coalesce(list_sort(list(v) FILTER (WHERE r IS NULL)), []) AS new_categories
        FROM u JOIN lct USING (feature) GROUP BY u.feature, lct.n),
allrows AS (SELECT * FROM num UNION ALL SELECT * FROM cat),
st AS (SELECT *, CASE WHEN psi >= 0.25 THEN 'significant' WHEN psi >= 0.10 THEN 'moderate' ELSE 'none' END AS drift_status FROM allrows)
SELECT feature, kind, psi, drift_status, ks_statistic, reference_mean, live_mean, n_live_samples, new_categories,
  CASE max(CASE drift_status WHEN 'significant' THEN 2 WHEN 'moderate' THEN 1 ELSE 0 END) OVER ()
       WHEN 2 THEN 'significant' WHEN 1 THEN 'moderate' ELSE 'none' END AS overall_status
FROM st
"""

MODEL_VERSION_DRIFT_SQL = "WITH live AS (" + " UNION ALL ".join(
    f"SELECT model_version, '{k}' AS feature, " + _logged_channel(k) + " AS v FROM prediction_audit" for k in CHANNEL_DISPLAY.values()
) + """),
texts AS (SELECT model_version, 'Machine_Model' AS feature, """ + _logged_text("Machine_Model") + """ AS v FROM prediction_audit
          UNION ALL SELECT model_version, 'Location', """ + _logged_text("Location") + """ FROM prediction_audit),
ref AS (SELECT DISTINCT ON (model_version, feature) * FROM drift_references),
cref AS (SELECT DISTINCT model_version, feature, category AS v, share AS r FROM category_references),
l AS (SELECT model_version, feature, v, count(*) OVER (PARTITION BY model_version, feature) AS n, avg(v) OVER (PARTITION BY model_version, feature) AS live_mean,
             bin_edges AS e FROM live JOIN ref USING (model_version, feature) WHERE v IS NOT NULL),
b AS (SELECT model_version, feature, n, live_mean, least(len(list_filter(e, lambda x: x <= greatest(v, e[1]))), len(e) - 1) AS b, count(*) AS c FROM l WHERE n >= 50 GROUP BY ALL),
bins AS (SELECT model_version, feature, unnest(bin_freq) AS r, unnest(range(1, len(bin_freq) + 1)) AS b FROM ref),
heads AS (SELECT DISTINCT model_version, feature, n, live_mean FROM b),
shares AS (SELECT heads.*, greatest(r, 1e-6) AS r, greatest(coalesce(c, 0) / heads.n, 1e-6) AS s
           FROM heads JOIN bins USING (model_version, feature) LEFT JOIN b USING (model_version, feature, b)),
both_ AS (SELECT model_version, feature, v, 0 AS a, 1 AS l FROM l UNION ALL SELECT model_version, feature, unnest(sample), 1, 0 FROM ref),
steps AS (SELECT model_version, feature, v, sum(a) AS a, sum(l) AS l FROM both_ GROUP BY ALL),
cdf AS (SELECT model_version, feature, sum(a) OVER w / sum(a) OVER g - sum(l) OVER w / sum(l) OVER g AS gap
        FROM steps WINDOW w AS (PARTITION BY model_version, feature ORDER BY v), g AS (PARTITION BY model_version, feature)),
ks AS (SELECT model_version, feature, round(max(abs(gap)), 4) AS ks FROM cdf GROUP BY ALL),
num AS (SELECT model_version, feature, round(sum((s - r) * ln(s / r)), 4) AS psi, any_value(ks) AS ks_statistic, round(any_value(mean), 3) AS reference_mean,
               round(any_value(live_mean), 3) AS live_mean, any_value(n) AS n_live_samples, NULL::VARCHAR[] AS new_categories
        FROM shares JOIN ks USING (model_version, feature) JOIN ref USING (model_version, feature) GROUP BY model_version, feature),
tc AS (SELECT model_version, feature, v, count(*) AS c FROM texts WHERE v IS NOT NULL GROUP BY ALL),
tn AS (SELECT model_version, feature, sum(c) AS n FROM tc SEMI JOIN cref USING (model_version, feature) GROUP BY ALL HAVING sum(c) >= 50),
u AS (SELECT model_version, feature, v, r, greatest(coalesce(c, 0) / n, 1e-6) AS s, greatest(coalesce(r, 0), 1e-6) AS q, n
      FROM (SELECT * FROM cref FULL JOIN tc USING (model_version, feature, v)) JOIN tn USING (model_version, feature)),
cat AS (SELECT model_version, feature, round(sum((s - q) * ln(s / q)), 4) AS psi, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, any_value(n),
               coalesce(list_sort(list(v) FILTER (WHERE r IS NULL)), []) FROM u GROUP BY model_version, feature),
rows_ AS (SELECT *, CASE WHEN psi >= 0.25 THEN 'significant' WHEN psi >= 0.10 THEN 'moderate' ELSE 'none' END AS drift_status
          FROM (SELECT * FROM num UNION ALL SELECT * FROM cat))
SELECT model_version, feature, psi, drift_status, ks_statistic, reference_mean, live_mean, n_live_samples::BIGINT AS n_live_samples, new_categories,
       CASE max(psi) OVER (PARTITION BY model_version) >= 0.25 WHEN true THEN 'significant'
            ELSE CASE max(psi) OVER (PARTITION BY model_version) >= 0.10 WHEN true THEN 'moderate' ELSE 'none' END END AS overall_status
FROM rows_
UNION ALL
SELECT model_version, NULL, NULL, NULL, NULL, NULL, NULL, count(*), NULL, 'unavailable' FROM prediction_audit
WHERE model_version NOT IN (SELECT model_version FROM drift_references UNION SELECT model_version FROM category_references) GROUP BY model_version
"""
