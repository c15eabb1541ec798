"""Jobs over the labelled telemetry table (pump_readings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.functions.columns import logged_inputs_json
from pumpwatch.operators import features as feat
from pumpwatch.operators import profile
from pumpwatch.operators.encode import fold_states as fold
from pumpwatch.operators.readings import nan_as_null
from pumpwatch.operators.rules import diagnose
from pumpwatch.plans.common import (
    CLEAN_READINGS_SQL,
    clean_readings_base,
    raw_readings,
    reference_period,
    source_key,
    write_side_output,
)
from pumpwatch.schemas import AT_RISK_STATES, CHANNELS, READING_COLUMNS


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-filled clean readings (position interpolation per pump, then fleet median)."""
    return feat.clean_readings(raw_readings(spark, folder))


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table, written to the shared folder and read back."""
    return feat.engineer_features(raw_readings(spark, folder))


def latest_per_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Each pump's latest reading (greatest time, then id), values as stored.

    Ranked as a per-pump top-1: Spark plans it with WindowGroupLimit, which keeps
    one candidate per pump in each task before the shuffle."""
    raw = raw_readings(spark, folder)
    rows = raw.where(F.col("asset_id").isNotNull() & F.col("reading_ts").isNotNull())
    w = Window.partitionBy("asset_id").orderBy(F.desc("reading_ts"), F.desc("reading_id"))
    top = rows.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")
    return nan_as_null(top).select(*READING_COLUMNS)


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Last max(1, floor(0.2 n)) readings of each pump are 'test'."""
    seq = _sequenced(spark, folder)
    n_test = F.greatest(F.lit(1), F.floor(F.col("_n") * 0.2))
    return seq.select("reading_id", "asset_id", "reading_ts", F.when(F.col("_pos") > F.col("_n") - n_test, "test").otherwise("train").alias("split"))


def _sequenced(spark: SparkSession, folder: str) -> DataFrame:
    from pumpwatch.operators.sequence import sequence_rows

    base = nan_as_null(raw_readings(spark, folder).where(F.col("asset_id").isNotNull() & F.col("reading_ts").isNotNull()))
    return sequence_rows(base, [])


def asset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.asset_profile(clean_readings_base(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(clean_readings_base(spark, folder))


def describe_channels(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_channels(clean_readings_base(spark, folder))


def state_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return profile.state_ranges(clean_readings_base(spark, folder))


def corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.corr_matrix(clean_readings_base(spark, folder), CHANNELS + ["rul_hours"])


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    bins = {c: 40 for c in CHANNELS}
    bins["rul_hours"] = 50
    return profile.histogram(clean_readings_base(spark, folder), bins)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.iqr_outliers(clean_readings_base(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(clean_readings_base(spark, folder))


def kde_rul_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return profile.kde_by_state(clean_readings_base(spark, folder))


def normal_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis baseline: per-channel mean/std of Normal rows of the gap-filled table,
    stored for the models trained on this input."""
    base = profile.channel_baseline(feat.clean_readings(raw_readings(spark, folder)))
    return spark.read.parquet(write_side_output(spark, base, "baselines", source_key(folder)))


def baseline_dict(baseline: DataFrame) -> dict[str, tuple[float, float]]:
    """The four-row baseline as {channel: (mean, std)} (a handful of numbers)."""
    got = {r["column_name"]: (r["mean"], r["std"]) for r in baseline.collect()}
    return {c: got.get(c, (0.0, 1.0)) for c in CHANNELS}


def diagnose_fault(spark: SparkSession, folder: str) -> DataFrame:
    """Fault diagnosis of at-risk readings against the Normal baseline."""
    clean = feat.clean_readings(raw_readings(spark, folder))
    base = baseline_dict(profile.channel_baseline(clean))
    rows = clean.where(F.col("failure_state").isin(*AT_RISK_STATES))
    out = diagnose(rows, base)
    return out.select(
        "reading_id", "predicted_fault", F.col("fault_confidence").alias("confidence"), "dominant_channel",
        *[f"z_{c}" for c in CHANNELS],
    )


def training_rows_by_pump(spark: SparkSession, folder: str) -> DataFrame:
    return profile.training_rows_by_pump(clean_readings_base(spark, folder))


def chi_square_stat(spark: SparkSession, folder: str) -> DataFrame:
    stat = profile.chi_square(clean_readings_base(spark, folder))
    row = stat.first()
    p = profile.chi2_sf(row["statistic"], row["dof"]) if row is not None else None
    return stat.withColumn("p_value", F.lit(p).cast("double")).select("statistic", "dof", "p_value", "n")


def binned_mi(spark: SparkSession, folder: str) -> DataFrame:
    return profile.binned_mi(clean_readings_base(spark, folder))


def fold_states(spark: SparkSession, folder: str) -> DataFrame:
    return fold(raw_readings(spark, folder)).select("reading_id", "failure_state", "health_state", "class_id", "is_terminal")


def audit_json(spark: SparkSession, folder: str) -> DataFrame:
    """Model inputs of each clean reading as a JSON object (NaN written as NaN, NULL as null)."""
    raw = raw_readings(spark, folder).where(F.col("asset_id").isNotNull() & F.col("reading_ts").isNotNull()).dropDuplicates(["reading_id"])
    inputs = F.struct(
        F.col("vibration_mm_s").alias("Vibration_mm_s"), F.col("temperature_c").alias("Temperature_C"),
        F.col("pressure_psi").alias("Pressure_psi"), F.col("flow_rate_m3_h").alias("Flow_Rate_m3_h"),
        F.col("machine_model").alias("Machine_Model"), F.col("location").alias("Location"),
    )
    keys = ["Vibration_mm_s", "Temperature_C", "Pressure_psi", "Flow_Rate_m3_h"]
    return raw.select("reading_id", logged_inputs_json(inputs, keys).alias("input_features"))


def seeded_sample(spark: SparkSession, folder: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """min(n, population) reference-period readings, chosen by a seeded hash of reading_id.

    A global top-n by hash: each task keeps its n smallest hashes (TakeOrderedAndProject),
    so the choice is independent of partitioning and needs no shuffle of the population."""
    pop = reference_period(clean_readings_base(spark, folder))
    key = F.xxhash64(F.col("reading_id"), F.lit(seed))
    return pop.withColumn("_h", key).orderBy("_h", "reading_id").limit(n).drop("_h")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of the channels with mean / population std fitted on the training split."""
    raw = raw_readings(spark, folder)
    seq = feat.clean_sequenced(raw)
    n_test = F.greatest(F.lit(1), F.floor(F.col("_n") * 0.2))
    split = seq.withColumn("split", F.when(F.col("_pos") > F.col("_n") - n_test, "test").otherwise("train"))
    fit = split.where(F.col("split") == "train").agg(
        *[x for c in CHANNELS for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]
    )
    # the fitted means and stds are stored, then applied from the stored copy
    fit = spark.read.parquet(write_side_output(spark, fit, "scalers", source_key(folder)))
    out = split.crossJoin(F.broadcast(fit))
    z = [
        ((F.col(c) - F.col(f"m_{c}")) / F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}"))).alias(f"z_{c}")
        for c in CHANNELS
    ]
    return out.select("reading_id", "split", *z)


def corr_prune(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    from pumpwatch.operators.selection import correlation_prune

    feats = engineer_features(spark, folder)
    return correlation_prune(feats, candidate_features(feats.columns), threshold)


def candidate_features(columns: list[str]) -> list[str]:
    """Engineered feature columns in pruning order: _pct and interactions last, else by name."""
    from pumpwatch.schemas import INTERACTIONS

    aside = set(READING_COLUMNS) | {"rul_hours", "failure_state", "split", "label"}
    cands = [c for c in columns if c not in aside]
    late = [c for c in cands if c.endswith("_pct") or c in INTERACTIONS]
    early = [c for c in cands if c not in late]
    return sorted(early) + sorted(late)



def ingest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings table written under the shared folder and read back."""
    from pumpwatch.session import fresh_path
    from pumpwatch.sources.tables import table_path
    from pumpwatch.sources.telemetry import ingest_readings as ingest

    clean, _quarantine = ingest(spark, table_path(folder, "pump_readings"), fresh_path(spark, "ingest", source_key(folder), "pump_readings"))
    return clean


# Reference SQL (DuckDB) of the reports above, over tables registered as views by name.
_CLEAN = "WITH clean AS (" + CLEAN_READINGS_SQL + ")\n"

LATEST_READING_PER_PUMP_SQL = _CLEAN + """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY reading_ts DESC, reading_id DESC) AS rk FROM clean)
WHERE rk = 1
"""

CHRONOLOGICAL_SPLIT_SQL = _CLEAN + """
SELECT reading_id, asset_id, reading_ts,
       CASE WHEN row_number() OVER (PARTITION BY asset_id ORDER BY reading_ts, reading_id)
                 > count(*) OVER (PARTITION BY asset_id) - greatest(1, floor(0.2 * count(*) OVER (PARTITION BY asset_id)))
            THEN 'test' ELSE 'train' END AS split
FROM clean
"""

FLEET_PROFILE_SQL = _CLEAN + """
, per AS (SELECT asset_id, count(*) AS n, min(reading_ts) AS t0, max(reading_ts) AS t1 FROM clean GROUP BY asset_id)
SELECT count(*)::BIGINT AS n_assets, min(t0) AS first_ts, max(t1) AS last_ts, min(n)::BIGINT AS min_readings,
       max(n)::BIGINT AS max_readings, median(n)::DOUBLE AS median_readings, count(DISTINCT n)::BIGINT AS n_distinct_sizes,
       sum(n)::BIGINT AS n_rows
FROM per
"""

STATE_COUNTS_IN_ORDER_SQL = _CLEAN + """
, wanted(position, state) AS (VALUES (1, 'Normal'), (2, 'Warning'), (3, 'Critical'), (4, 'Bearing_Failure'), (5, 'Motor_Failure'), (6, 'Seal_Failure'))
SELECT w.position, w.state, count(c.reading_id)::BIGINT AS n_rows, count(c.reading_id) / (SELECT count(*) FROM clean) AS share
FROM wanted w LEFT JOIN clean c ON c.failure_state = w.state
GROUP BY w.position, w.state
"""

CHANNEL_SUMMARY_SQL = _CLEAN + """
, long AS (
  SELECT 'vibration_mm_s' AS column_name, vibration_mm_s AS v FROM clean UNION ALL
  SELECT 'temperature_c', temperature_c FROM clean UNION ALL
  SELECT 'pressure_psi', pressure_psi FROM clean UNION ALL
  SELECT 'flow_rate_m3_h', flow_rate_m3_h FROM clean)
SELECT column_name, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY column_name
"""

STATE_CHANNEL_RANGES_SQL = _CLEAN + """
, long AS (
  SELECT failure_state, 'vibration_mm_s' AS column_name, vibration_mm_s AS v FROM clean UNION ALL
  SELECT failure_state, 'temperature_c', temperature_c FROM clean UNION ALL
  SELECT failure_state, 'pressure_psi', pressure_psi FROM clean UNION ALL
  SELECT failure_state, 'flow_rate_m3_h', flow_rate_m3_h FROM clean)
SELECT failure_state, column_name, min(v) AS min, max(v) AS max, count(v)::BIGINT AS n FROM long GROUP BY failure_state, column_name
"""

IQR_OUTLIER_COUNTS_SQL = _CLEAN + """
, long AS (
  SELECT 'vibration_mm_s' AS column_name, vibration_mm_s AS v FROM clean UNION ALL
  SELECT 'temperature_c', temperature_c FROM clean UNION ALL
  SELECT 'pressure_psi', pressure_psi FROM clean UNION ALL
  SELECT 'flow_rate_m3_h', flow_rate_m3_h FROM clean),
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count(v) AS n FROM long WHERE v IS NOT NULL GROUP BY column_name)
SELECT q.column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers, n::BIGINT AS n,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / n AS share
FROM q JOIN long l ON l.column_name = q.column_name AND l.v IS NOT NULL
GROUP BY q.column_name, q1, q3, n
"""

PUMP_TRAINING_READINESS_SQL = _CLEAN + """
SELECT asset_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE rul_hours IS NOT NULL AND failure_state IN ('Normal','Warning','Critical','Bearing_Failure','Motor_Failure','Seal_Failure'))::BIGINT AS n_labelled,
       min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       (count(*) FILTER (WHERE vibration_mm_s IS NULL) + count(*) FILTER (WHERE temperature_c IS NULL)
        + count(*) FILTER (WHERE pressure_psi IS NULL) + count(*) FILTER (WHERE flow_rate_m3_h IS NULL)) / (4.0 * count(*)) AS missing_share,
       greatest(1, floor(0.2 * count(*)))::BIGINT AS n_test
FROM clean GROUP BY asset_id
"""

STATE_FOLDING_SQL = """
SELECT reading_id, failure_state,
       CASE WHEN failure_state = 'Normal' THEN 'Normal' WHEN failure_state = 'Warning' THEN 'Warning'
            WHEN failure_state IN ('Critical','Bearing_Failure','Motor_Failure','Seal_Failure') THEN 'Critical' END AS health_state,
       CASE WHEN failure_state = 'Normal' THEN 0 WHEN failure_state = 'Warning' THEN 1
            WHEN failure_state IN ('Critical','Bearing_Failure','Motor_Failure','Seal_Failure') THEN 2 END::INTEGER AS class_id,
       CASE WHEN failure_state IN ('Bearing_Failure','Motor_Failure','Seal_Failure') THEN true
            WHEN failure_state IN ('Normal','Warning','Critical') THEN false END AS is_terminal
FROM pump_readings
"""


def _gap_filled_sql() -> str:
    """Reference SQL for clean_readings: interpolation by position, then the fleet median."""
    chans = ["vibration_mm_s", "temperature_c", "pressure_psi", "flow_rate_m3_h"]
    w_before = "(PARTITION BY asset_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    w_after = "(PARTITION BY asset_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    known = ",\n  ".join(
        f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER {w_before} AS {c}_pp, "
        f"last_value({c} IGNORE NULLS) OVER {w_before} AS {c}_pv, "
        f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER {w_after} AS {c}_np, "
        f"first_value({c} IGNORE NULLS) OVER {w_after} AS {c}_nv"
        for c in chans
    )
    interp = ",\n  ".join(
        f"coalesce({c}, CASE WHEN {c}_pv IS NULL THEN {c}_nv WHEN {c}_nv IS NULL THEN {c}_pv "
        f"ELSE {c}_pv + ({c}_nv - {c}_pv) * (pos - {c}_pp) / ({c}_np - {c}_pp) END) AS {c}"
        for c in chans
    )
    filled = ",\n  ".join(f"coalesce({c}, (SELECT median({c}) FROM interp)) AS {c}" for c in chans)
    return _CLEAN + f""", seq AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY reading_ts, reading_id) AS pos,
         count(*) OVER (PARTITION BY asset_id) AS n FROM clean),
known AS (SELECT *,
  {known}
  FROM seq),
interp AS (SELECT reading_id, asset_id, reading_ts, machine_model, location, rul_hours, failure_state, ingested_at, pos, n,
  {interp}
  FROM known),
filled AS (SELECT reading_id, asset_id, reading_ts, machine_model, location,
  {filled},
  rul_hours, failure_state, ingested_at, pos, n FROM interp)
"""


GAP_FILLED_READINGS_SQL = _gap_filled_sql() + """
SELECT reading_id, asset_id, reading_ts, machine_model, location, vibration_mm_s, temperature_c, pressure_psi,
       flow_rate_m3_h, rul_hours, failure_state, ingested_at FROM filled
"""


def _feature_sql() -> str:
    """Reference SQL for engineer_features over the gap-filled readings."""
    chans = ["vibration_mm_s", "temperature_c", "pressure_psi", "flow_rate_m3_h"]
    w = "(PARTITION BY asset_id ORDER BY pos)"
    cols = []
    for c in chans:
        for n in (4, 12, 24):
            frame = f"(PARTITION BY asset_id ORDER BY pos ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
            cols.append(f"avg({c}) OVER {frame} AS {c}_mean_{n}")
            cols.append(f"CASE WHEN count({c}) OVER {frame} = 1 THEN 0.0 ELSE stddev_samp({c}) OVER {frame} END AS {c}_std_{n}")
        for k in (1, 2, 3):
            cols.append(f"CASE WHEN pos > {k} THEN lag({c}, {k}) OVER {w} WHEN n > {k} THEN first_value({c}) OVER {w} END AS {c}_lag_{k}")
        cols.append(f"CASE WHEN pos = 1 THEN 0.0 ELSE coalesce({c} - lag({c}) OVER {w}, 0.0) END AS {c}_rate")
        cols.append(
            f"CASE WHEN pos = 1 THEN 0.0 ELSE coalesce(CASE WHEN lag({c}) OVER {w} <> 0 THEN {c} / lag({c}) OVER {w} - 1 END, 0.0) END AS {c}_pct"
        )
    cols += [
        "temperature_c * pressure_psi AS temp_x_pressure", "vibration_mm_s * temperature_c AS vibration_x_temp",
        "vibration_mm_s * pressure_psi AS vibration_x_pressure", "flow_rate_m3_h * pressure_psi AS flow_x_pressure",
        "CASE WHEN machine_model IS NOT NULL THEN (dense_rank() OVER (PARTITION BY machine_model IS NULL ORDER BY machine_model) - 1)::INTEGER END AS machine_model_code",
    ]
    body = ",\n  ".join(cols)
    return _gap_filled_sql() + f"""
SELECT reading_id, asset_id, reading_ts, machine_model, location, vibration_mm_s, temperature_c, pressure_psi, flow_rate_m3_h,
  rul_hours, failure_state,
  {body}
FROM filled
"""


ENGINEERED_FEATURES_SQL = _feature_sql()

NORMAL_BASELINE_SQL = _gap_filled_sql() + """
, long AS (
  SELECT 'vibration_mm_s' AS column_name, vibration_mm_s AS v FROM filled WHERE failure_state = 'Normal' UNION ALL
  SELECT 'temperature_c', temperature_c FROM filled WHERE failure_state = 'Normal' UNION ALL
  SELECT 'pressure_psi', pressure_psi FROM filled WHERE failure_state = 'Normal' UNION ALL
  SELECT 'flow_rate_m3_h', flow_rate_m3_h FROM filled WHERE failure_state = 'Normal')
SELECT column_name, avg(v) AS mean, stddev_samp(v) AS std, count(v)::BIGINT AS n FROM long WHERE v IS NOT NULL GROUP BY column_name
"""

CLEAN_READINGS_TABLE_SQL = CLEAN_READINGS_SQL

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM pump_readings"

_LONG_FROM_CLEAN = """
, long AS (
  SELECT 'vibration_mm_s' AS column_name, vibration_mm_s AS v FROM clean UNION ALL
  SELECT 'temperature_c', temperature_c FROM clean UNION ALL
  SELECT 'pressure_psi', pressure_psi FROM clean UNION ALL
  SELECT 'flow_rate_m3_h', flow_rate_m3_h FROM clean UNION ALL
  SELECT 'rul_hours', rul_hours FROM clean)
"""

EQUAL_WIDTH_HISTOGRAM_SQL = _CLEAN + _LONG_FROM_CLEAN + """
, spec AS (SELECT column_name, CASE WHEN column_name = 'rul_hours' THEN 50 ELSE 40 END AS k, min(v) AS lo0, max(v) AS hi0
           FROM long WHERE v IS NOT NULL GROUP BY column_name),
binned AS (SELECT l.column_name, CASE WHEN hi0 = lo0 THEN 1 ELSE least(floor((v - lo0) / ((hi0 - lo0) / k))::BIGINT + 1, k) END AS bin
           FROM long l JOIN spec s USING (column_name) WHERE v IS NOT NULL),
grid AS (SELECT column_name, k, lo0, hi0, unnest(range(1, k + 1)) AS bin FROM spec)
SELECT g.column_name, g.bin::INTEGER AS bin, lo0 + (g.bin - 1) * ((hi0 - lo0) / k) AS lo,
       CASE WHEN g.bin = k THEN hi0 ELSE lo0 + g.bin * ((hi0 - lo0) / k) END AS hi, count(b.bin)::BIGINT AS n
FROM grid g LEFT JOIN binned b ON b.column_name = g.column_name AND b.bin = g.bin
GROUP BY g.column_name, g.bin, k, lo0, hi0
"""

BOX_STATISTICS_SQL = _CLEAN + _LONG_FROM_CLEAN + """
, q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
        FROM long WHERE v IS NOT NULL AND column_name <> 'rul_hours' GROUP BY column_name)
SELECT q.column_name, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN long l ON l.column_name = q.column_name AND l.v IS NOT NULL
GROUP BY q.column_name, q1, median, q3
"""


def _corr_sql() -> str:
    cols = ["vibration_mm_s", "temperature_c", "pressure_psi", "flow_rate_m3_h", "rul_hours"]
    parts = []
    for a in cols:
        for b in cols:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
                f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) FILTER (WHERE {both}) END AS r, "
                f"count(*) FILTER (WHERE {both})::BIGINT AS n_pairs FROM clean"
            )
    return _CLEAN + "\n" + "\nUNION ALL\n".join(parts)


CHANNEL_CORRELATIONS_SQL = _corr_sql()

TRAIN_FITTED_ZSCORES_SQL = _gap_filled_sql() + """
, s AS (SELECT *, CASE WHEN pos > n - greatest(1, floor(0.2 * n)) THEN 'test' ELSE 'train' END AS split FROM filled),
fit AS (SELECT avg(vibration_mm_s) AS m1, stddev_pop(vibration_mm_s) AS s1, avg(temperature_c) AS m2, stddev_pop(temperature_c) AS s2,
               avg(pressure_psi) AS m3, stddev_pop(pressure_psi) AS s3, avg(flow_rate_m3_h) AS m4, stddev_pop(flow_rate_m3_h) AS s4
        FROM s WHERE split = 'train')
SELECT reading_id, split,
  (vibration_mm_s - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS z_vibration_mm_s,
  (temperature_c - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS z_temperature_c,
  (pressure_psi - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END AS z_pressure_psi,
  (flow_rate_m3_h - m4) / CASE WHEN s4 = 0 THEN 1 ELSE s4 END AS z_flow_rate_m3_h
FROM s, fit
"""

DECILE_INFORMATION_SQL = _CLEAN + """
, c AS (SELECT *, CASE WHEN failure_state = 'Normal' THEN 'Normal' WHEN failure_state = 'Warning' THEN 'Warning'
                       WHEN failure_state IN ('Critical','Bearing_Failure','Motor_Failure','Seal_Failure') THEN 'Critical' END AS cls FROM clean),
long AS (
  SELECT 'vibration_mm_s' AS column_name, vibration_mm_s AS v, cls FROM c UNION ALL
  SELECT 'temperature_c', temperature_c, cls FROM c UNION ALL
  SELECT 'pressure_psi', pressure_psi, cls FROM c UNION ALL
  SELECT 'flow_rate_m3_h', flow_rate_m3_h, cls FROM c),
l AS (SELECT * FROM long WHERE cls IS NOT NULL AND v IS NOT NULL),
e AS (SELECT column_name, quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM l GROUP BY column_name),
b AS (SELECT l.column_name, len(list_filter(edges, lambda x: x < v)) AS bin, cls FROM l JOIN e USING (column_name)),
j AS (SELECT column_name, bin, cls, count(*) AS nbc FROM b GROUP BY ALL),
jj AS (SELECT *, sum(nbc) OVER (PARTITION BY column_name, bin) AS nb, sum(nbc) OVER (PARTITION BY column_name, cls) AS nc,
              sum(nbc) OVER (PARTITION BY column_name) AS n FROM j),
mi AS (SELECT column_name, sum(nbc / n * ln(nbc * n / (nb * nc))) AS mi, max(n) AS n FROM jj GROUP BY column_name)
SELECT column_name, mi, rank() OVER (ORDER BY mi DESC)::INTEGER AS rank, n::BIGINT AS n FROM mi
"""

RUL_DENSITY_SQL = _CLEAN + """
, r AS (SELECT failure_state AS state, rul_hours AS xi FROM clean
        WHERE rul_hours IS NOT NULL AND failure_state IN ('Normal','Warning','Critical','Bearing_Failure','Motor_Failure','Seal_Failure')),
rng AS (SELECT min(xi) AS lo, max(xi) AS hi FROM r),
st AS (SELECT state, count(*) AS n, stddev_samp(xi) AS s FROM r GROUP BY state HAVING count(*) >= 2 AND stddev_samp(xi) > 0),
h AS (SELECT state, n, s * pow(n, -0.2) AS h FROM st),
grid AS (SELECT g + 1 AS grid_index, lo + (hi - lo) * g / 199.0 AS x FROM rng, range(0, 200) t(g))
SELECT h.state, grid.grid_index::INTEGER AS grid_index, grid.x,
       sum(exp(-0.5 * ((grid.x - r.xi) / h.h) * ((grid.x - r.xi) / h.h))) / (h.n * h.h * sqrt(2 * pi())) AS density
FROM h JOIN r USING (state) CROSS JOIN grid
GROUP BY h.state, grid.grid_index, grid.x, h.n, h.h
"""

FAULT_DIAGNOSIS_SQL = _gap_filled_sql() + """
, base AS (SELECT avg(vibration_mm_s) FILTER (WHERE failure_state = 'Normal') AS m1, stddev_samp(vibration_mm_s) FILTER (WHERE failure_state = 'Normal') AS s1,
                  avg(temperature_c) FILTER (WHERE failure_state = 'Normal') AS m2, stddev_samp(temperature_c) FILTER (WHERE failure_state = 'Normal') AS s2,
                  avg(pressure_psi) FILTER (WHERE failure_state = 'Normal') AS m3, stddev_samp(pressure_psi) FILTER (WHERE failure_state = 'Normal') AS s3,
                  avg(flow_rate_m3_h) FILTER (WHERE failure_state = 'Normal') AS m4, stddev_samp(flow_rate_m3_h) FILTER (WHERE failure_state = 'Normal') AS s4
           FROM filled),
z AS (SELECT reading_id,
        abs((vibration_mm_s - m1) / CASE WHEN coalesce(s1, 0) = 0 THEN 1e-9 ELSE s1 END) AS zv,
        abs((temperature_c - m2) / CASE WHEN coalesce(s2, 0) = 0 THEN 1e-9 ELSE s2 END) AS zt,
        abs((pressure_psi - m3) / CASE WHEN coalesce(s3, 0) = 0 THEN 1e-9 ELSE s3 END) AS zp,
        abs((flow_rate_m3_h - m4) / CASE WHEN coalesce(s4, 0) = 0 THEN 1e-9 ELSE s4 END) AS zf
      FROM filled, base WHERE failure_state IN ('Warning','Critical','Bearing_Failure','Motor_Failure','Seal_Failure')),
sc AS (SELECT *, zv AS sb, zt AS sm, (zp + zf) / 2 AS ss FROM z),
rk AS (SELECT *,
  CASE WHEN sb >= sm AND sb >= ss THEN 'Bearing_Failure' WHEN sm >= ss THEN 'Motor_Failure' ELSE 'Seal_Failure' END AS top_f,
  greatest(sb, sm, ss) AS top,
  CASE WHEN sb >= sm AND sb >= ss THEN greatest(sm, ss) WHEN sm >= ss THEN greatest(sb, ss) ELSE greatest(sb, sm) END AS runner
  FROM sc)
SELECT reading_id,
  CASE WHEN top <= 0 OR top < 1.15 * runner THEN 'Unknown_Critical_Fault' ELSE top_f END AS predicted_fault,
  CASE WHEN top <= 0 THEN 0.0 ELSE round(1 - runner / top, 4) END AS confidence,
  CASE WHEN top <= 0 OR top < 1.15 * runner THEN 'none (ambiguous)'
       WHEN top_f = 'Bearing_Failure' THEN 'Vibration_mm_s' WHEN top_f = 'Motor_Failure' THEN 'Temperature_C'
       ELSE 'Pressure_psi & Flow_Rate_m3_h' END AS dominant_channel,
  round(zv, 4) AS z_vibration_mm_s, round(zt, 4) AS z_temperature_c, round(zp, 4) AS z_pressure_psi, round(zf, 4) AS z_flow_rate_m3_h
FROM rk
"""

# Chi-square independence of location and health class; the tail probability uses the
# closed form for even degrees of freedom, exp(-x/2) * sum_{i<k/2} (x/2)^i / i!.
LOCATION_CLASS_CHI_SQUARE_SQL = _CLEAN + """
, r AS (SELECT location AS loc, CASE WHEN failure_state = 'Normal' THEN 'Normal' WHEN failure_state = 'Warning' THEN 'Warning'
               WHEN failure_state IN ('Critical','Bearing_Failure','Motor_Failure','Seal_Failure') THEN 'Critical' END AS cls FROM clean),
o AS (SELECT loc, cls, count(*) AS o FROM r WHERE loc IS NOT NULL AND cls IS NOT NULL GROUP BY ALL),
rt AS (SELECT loc, sum(o) AS rt FROM o GROUP BY loc), ct AS (SELECT cls, sum(o) AS ct FROM o GROUP BY cls),
tot AS (SELECT sum(o) AS n, count(DISTINCT loc) AS nr, count(DISTINCT cls) AS nc FROM o),
stat AS (SELECT sum(pow(coalesce(o.o, 0) - rt * ct / n, 2) / (rt * ct / n)) AS x, (nr - 1) * (nc - 1) AS k, n
         FROM rt CROSS JOIN ct CROSS JOIN tot LEFT JOIN o ON o.loc = rt.loc AND o.cls = ct.cls GROUP BY nr, nc, n)
SELECT x AS statistic, k::INTEGER AS dof,
  CASE WHEN k % 2 = 0 AND k > 0 THEN exp(-x / 2) * (SELECT sum(exp(i * ln(x / 2) - lgamma(i + 1))) FROM range(0, (k / 2)::BIGINT) t(i)) END AS p_value,
  n::BIGINT AS n
FROM stat
"""


def _prune_sql() -> str:
    """Reference SQL for corr_prune over the engineered features (candidate order, pairwise r, keeper)."""
    from pumpwatch.operators.features import feature_columns

    everything = feature_columns() + ["machine_model_code"]
    late = [c for c in everything if c.endswith("_pct") or c.startswith(("temp_x", "vibration_x", "flow_x"))]
    cands = sorted(c for c in everything if c not in late) + sorted(late)
    values = ", ".join(f"({i}, {c}::DOUBLE)" for i, c in enumerate(cands))
    names = ", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(cands))
    return ENGINEERED_FEATURES_SQL.replace("\nSELECT reading_id, asset_id", "\n, feats AS (SELECT reading_id, asset_id", 1) + f"""
  ), long AS (SELECT reading_id, t.i, t.x FROM feats, LATERAL (VALUES {values}) t(i, x) WHERE t.x IS NOT NULL),
pr AS (SELECT a.i, b.i AS j,
         CASE WHEN count(*) >= 2 AND var_samp(a.x) > 0 AND var_samp(b.x) > 0 THEN corr(a.x, b.x) END AS r
       FROM long a JOIN long b ON a.reading_id = b.reading_id AND a.i < b.i GROUP BY a.i, b.i),
hit AS (SELECT i, min(j) AS j FROM pr WHERE abs(r) > 0.9 GROUP BY i),
names(position, feature) AS (VALUES {names})
SELECT n.position::INTEGER AS position, n.feature, hit.j IS NULL AS kept, k.feature AS keeper, pr.r AS r
FROM names n LEFT JOIN hit ON hit.i = n.position - 1 LEFT JOIN names k ON k.position = hit.j + 1
LEFT JOIN pr ON pr.i = hit.i AND pr.j = hit.j
"""


CORRELATION_PRUNING_SQL = _prune_sql()
