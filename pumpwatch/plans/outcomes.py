"""What happened to the pumps after all: failures, warnings before them, labels and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.functions.columns import nan_to_null, parse_audit_ts, utc_date
from pumpwatch.operators.encode import fold_state
from pumpwatch.operators.metrics import grouped_accuracy
from pumpwatch.operators.quantiles import grouped_quantiles
from pumpwatch.operators.readings import count_if
from pumpwatch.operators.timeline import HOUR_SECONDS, carried, hour_number, hours_between
from pumpwatch.plans.common import CLEAN_READINGS_SQL, clean_readings_base, source_key, write_side_output
from pumpwatch.plans.monitoring import LOGGED_TS_SQL, audit_log
from pumpwatch.schemas import CHANNELS, KNOWN_STATES, TERMINAL_STATES
from pumpwatch.session import shared_dir

# How far before a failure a prediction still counts as a warning of it.
HORIZON_HOURS = 360.0
# How old a labelled reading may be to judge a prediction.
MAX_AGE_HOURS = 24.0


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and mean, least and greatest value per channel for every pump and UTC hour, stored as a table."""
    hour = hour_number(F.col("reading_ts"))
    values = [f(c).alias(f"{c}_{name}") for c in CHANNELS for name, f in (("mean", F.avg), ("min", F.min), ("max", F.max))]
    rows = clean_readings_base(spark, folder).groupBy("asset_id", hour.alias("hour")).agg(F.count("*").alias("n_readings"), *values)
    start = F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour_start")
    table = rows.select("asset_id", start, *[c for c in rows.columns if c not in ("asset_id", "hour")])
    return spark.read.parquet(write_side_output(spark, table, "hourly_rollup", source_key(folder)))


def label_remaining_life(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from every reading to its pump's next recorded failure, beside the delivered label, stored as a table.

    NULL after the last failure: when the pump will fail is not known.
    """
    clean = clean_readings_base(spark, folder).select("reading_id", "asset_id", "reading_ts", "failure_state", "rul_hours")
    failure = F.when(F.col("failure_state").isin(TERMINAL_STATES), F.struct("reading_ts", "reading_id", "failure_state"))
    rows = carried(clean, failure, "next", ahead=True)
    label = hours_between(F.col("reading_ts"), F.col("next.reading_ts"))
    table = rows.select(
        "reading_id", "asset_id", "reading_ts", label.alias("rul_label"), F.col("next.failure_state").alias("next_failure"),
        "rul_hours", (label - F.col("rul_hours")).alias("difference"),
    )
    return spark.read.parquet(write_side_output(spark, table, "remaining_life_labels", source_key(folder)))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per pump and UTC day, readings that arrived after later-stamped ones of the pump, and how late they were."""
    clean = clean_readings_base(spark, folder).select("asset_id", "reading_ts", "ingested_at")
    rows = carried(clean, F.col("ingested_at"), "first_later", ahead=True, apart=1).select(
        "asset_id", utc_date(F.col("reading_ts")).alias("day"),
        F.when(F.col("first_later") < F.col("ingested_at"), hours_between(F.col("reading_ts"), F.col("ingested_at"))).alias("lag"),
    )
    days = rows.groupBy("asset_id", "day").agg(F.count("*").alias("n_readings"), F.count("lag").alias("n_late"), F.max("lag").alias("max_lag_hours"))
    lags = grouped_quantiles(rows, ["asset_id", "day"], "lag", [0.5, 0.95]).drop("n")
    return days.join(lags, ["asset_id", "day"], "left").select(
        "asset_id", "day", "n_readings", "n_late", (F.col("n_late") / F.col("n_readings")).alias("late_share"),
        F.col("quantiles")[0].alias("p50_lag_hours"), F.col("quantiles")[1].alias("p95_lag_hours"), "max_lag_hours",
    )


def _failures(clean: DataFrame) -> DataFrame:
    """(asset_id, failure): the first reading of every run of failure readings, and the pump's failure before it."""
    known = clean.where(F.col("failure_state").isin(KNOWN_STATES)).select("asset_id", "reading_ts", "reading_id", "failure_state")
    seen = F.struct("reading_ts", "reading_id", "failure_state")
    # readings of the same time follow one another by reading_id, so they are looked at together
    moments = known.groupBy("asset_id", "reading_ts").agg(F.array_sort(F.collect_list(seen)).alias("readings"))
    moments = carried(moments, F.element_at("readings", -1), "before", apart=1)
    fails = lambda reading: F.coalesce(reading["failure_state"].isin(TERMINAL_STATES), F.lit(False))
    chain = F.concat(F.array("before"), "readings")
    starts = F.filter("readings", lambda reading, at: fails(reading) & ~fails(chain[at]))
    rows = moments.select("asset_id", "reading_ts", F.explode(starts).alias("failure"))
    # few rows that later steps read many times
    shared_dir(clean.sparkSession)
    rows = rows.checkpoint()
    return carried(rows, F.col("reading_ts"), "previous_ts", apart=1).select("asset_id", "failure", "previous_ts")


def failure_lead_times(spark: SparkSession, folder: str, horizon: float = HORIZON_HOURS) -> DataFrame:
    """Per failure in the telemetry: whether logged predictions warned of it, and how many hours ahead.

    A prediction belongs to the pump's next failure, if that comes within ``horizon`` hours.
    """
    failures = _failures(clean_readings_base(spark, folder))
    logged = audit_log(spark, folder).select("asset_id", parse_audit_ts(F.col("logged_at")).alias("ts"), "predicted_state")
    logged = logged.where(F.col("asset_id").isNotNull() & F.col("ts").isNotNull())
    failed = failures.select("asset_id", F.col("failure.reading_ts").alias("ts"), F.struct("failure", "previous_ts").alias("next"))
    both = carried(logged.unionByName(failed, allowMissingColumns=True), F.col("next"), "ahead", ahead=True, apart=1, ts="ts")
    mine = both.where(
        F.col("next").isNull() & (hours_between(F.col("ts"), F.col("ahead.failure.reading_ts")) <= horizon)
        & (F.col("ahead.previous_ts").isNull() | (F.col("ts") > F.col("ahead.previous_ts")))
    )
    alert = F.when(F.col("predicted_state").isin("Warning", "Critical"), F.col("ts"))
    warned = mine.groupBy(F.col("ahead.failure.reading_id").alias("failure_id")).agg(F.count("*").alias("n"), F.min(alert).alias("first_alert_ts"))
    rows = failures.select("asset_id", F.col("failure.reading_id").alias("failure_id"), F.col("failure.reading_ts").alias("failure_ts"), "failure.failure_state")
    outcome = F.when(F.col("first_alert_ts").isNotNull(), "warned").when(F.col("n") > 0, "missed").otherwise("not_scored")
    return rows.join(warned, "failure_id", "left").select(
        "failure_id", "asset_id", "failure_ts", "failure_state", F.coalesce("n", F.lit(0)).cast("long").alias("n_predictions"),
        "first_alert_ts", hours_between(F.col("first_alert_ts"), F.col("failure_ts")).alias("lead_hours"), outcome.alias("outcome"),
    )


def prediction_outcomes(spark: SparkSession, folder: str, max_age: float = MAX_AGE_HOURS) -> DataFrame:
    """Logged predictions against the pump's latest labelled reading at that time, per model version and month."""
    clean = clean_readings_base(spark, folder)
    labelled = clean.select("asset_id", F.col("reading_ts").alias("ts"), F.struct(
        "reading_ts", "reading_id", fold_state(F.col("failure_state"))[0].alias("state"), "rul_hours").alias("label")).where("label.state IS NOT NULL")
    logged = audit_log(spark, folder).where("predicted_state IS NOT NULL").select(
        "asset_id", parse_audit_ts(F.col("logged_at")).alias("ts"), "model_version", "predicted_state", nan_to_null(F.col("rul_hours")).alias("predicted_rul"))
    both = logged.where("ts IS NOT NULL").unionByName(labelled, allowMissingColumns=True)
    rows = carried(both, F.col("label"), "seen", ts="ts").where("predicted_state IS NOT NULL")
    seen = F.when(hours_between(F.col("seen.reading_ts"), F.col("ts")) <= max_age, F.col("seen"))
    rows = rows.select(
        "model_version", F.trunc(utc_date(F.col("ts")), "month").alias("month"), F.col("predicted_state").alias("pred"),
        seen["state"].alias("truth"), F.abs(F.col("predicted_rul") - seen["rul_hours"]).alias("error"),
    )
    keys = ["model_version", "month"]
    critical = F.col("truth") == "Critical"
    counts = rows.groupBy(*keys).agg(
        F.count("*").alias("n_predictions"), F.count("truth").alias("n_matched"),
        F.try_divide(count_if(critical & (F.col("pred") == "Critical")), count_if(critical)).alias("recall_critical"), F.avg("error").alias("rul_mae"),
    )
    quality = grouped_accuracy(rows.where("truth IS NOT NULL"), keys)
    return counts.join(quality, keys, "left").select(*keys, "n_predictions", "n_matched", "accuracy", "f1_macro", "recall_critical", "rul_mae")


# Reference SQL (DuckDB).
_CLEAN = "WITH clean AS (" + CLEAN_READINGS_SQL + ")"
_FAILED = "failure_state IN ('Bearing_Failure', 'Motor_Failure', 'Seal_Failure')"

HOURLY_ROLLUP_SQL = _CLEAN + """
SELECT asset_id, date_trunc('hour', reading_ts) AS hour_start, count(*) AS n_readings, """ + ", ".join(
    f"{f}({c}) AS {c}_{n}" for c in CHANNELS for n, f in (("mean", "avg"), ("min", "min"), ("max", "max"))) + """
FROM clean GROUP BY ALL
"""

REMAINING_LIFE_LABELS_SQL = _CLEAN + """,
l AS (SELECT c.*, (SELECT min({'ts': f.reading_ts, 'id': f.reading_id, 'state': f.failure_state}) FROM clean f
                   WHERE f.asset_id = c.asset_id AND f.reading_ts >= c.reading_ts AND f.""" + _FAILED + """) AS f FROM clean c)
SELECT reading_id, asset_id, reading_ts, (epoch_us(f.ts) - epoch_us(reading_ts)) / 3.6e9 AS rul_label, f.state AS next_failure,
       rul_hours, (epoch_us(f.ts) - epoch_us(reading_ts)) / 3.6e9 - rul_hours AS difference
FROM l
"""

LATE_ARRIVALS_SQL = _CLEAN + """,
l AS (SELECT asset_id, reading_ts::DATE AS day, CASE WHEN EXISTS (
        SELECT 1 FROM clean o WHERE o.asset_id = c.asset_id AND o.reading_ts > c.reading_ts AND o.ingested_at < c.ingested_at)
      THEN (epoch_us(ingested_at) - epoch_us(reading_ts)) / 3.6e9 END AS lag FROM clean c)
SELECT asset_id, day, count(*) AS n_readings, count(lag) AS n_late, count(lag) / count(*) AS late_share,
       quantile_cont(lag, 0.5) AS p50_lag_hours, quantile_cont(lag, 0.95) AS p95_lag_hours, max(lag) AS max_lag_hours
FROM l GROUP BY ALL
"""

FAILURE_LEAD_TIMES_SQL = _CLEAN + """,
k AS (SELECT *, """ + _FAILED + """ AS failed FROM clean
      WHERE failure_state IN ('Normal', 'Warning', 'Critical', 'Bearing_Failure', 'Motor_Failure', 'Seal_Failure')),
s AS (SELECT *, lag(failed, 1, false) OVER (PARTITION BY asset_id ORDER BY reading_ts, reading_id) AS was FROM k),
f AS (SELECT *, lag(reading_ts) OVER (PARTITION BY asset_id ORDER BY reading_ts, reading_id) AS previous FROM s WHERE failed AND NOT was),
p AS (SELECT asset_id, predicted_state, """ + LOGGED_TS_SQL + """ AS ts FROM prediction_audit),
j AS (SELECT f.reading_id, count(p.ts) AS n, min(p.ts) FILTER (WHERE p.predicted_state IN ('Warning', 'Critical')) AS alert
      FROM f LEFT JOIN p ON p.asset_id = f.asset_id AND p.ts < f.reading_ts::TIMESTAMP AND p.ts >= f.reading_ts::TIMESTAMP - INTERVAL 360 HOUR
                        AND (f.previous IS NULL OR p.ts > f.previous::TIMESTAMP) GROUP BY f.reading_id)
SELECT reading_id AS failure_id, asset_id, reading_ts AS failure_ts, failure_state, n AS n_predictions, alert::TIMESTAMPTZ AS first_alert_ts,
       (epoch_us(reading_ts) - epoch_us(alert)) / 3.6e9 AS lead_hours,
       CASE WHEN alert IS NOT NULL THEN 'warned' WHEN n > 0 THEN 'missed' ELSE 'not_scored' END AS outcome
FROM f JOIN j USING (reading_id)
"""

PREDICTION_OUTCOMES_SQL = _CLEAN + """,
y AS (SELECT asset_id, reading_ts::TIMESTAMP AS ts, reading_id, rul_hours, CASE WHEN failure_state IN ('Normal', 'Warning') THEN failure_state ELSE 'Critical' END AS state
      FROM clean WHERE failure_state IN ('Normal', 'Warning', 'Critical', 'Bearing_Failure', 'Motor_Failure', 'Seal_Failure')),
p AS (SELECT audit_id, asset_id, model_version, predicted_state AS pred, CASE WHEN isnan(rul_hours) THEN NULL ELSE rul_hours END AS rul, """ + LOGGED_TS_SQL + """ AS ts
      FROM prediction_audit WHERE predicted_state IS NOT NULL),
o AS (SELECT p.*, (SELECT max({'ts': y.ts, 'id': y.reading_id, 'state': y.state, 'rul': y.rul_hours}) FROM y
                   WHERE y.asset_id = p.asset_id AND y.ts <= p.ts AND y.ts >= p.ts - INTERVAL 24 HOUR) AS y FROM p WHERE ts IS NOT NULL),
r AS (SELECT model_version, date_trunc('month', ts)::DATE AS month, pred, y.state AS truth, abs(rul - y.rul) AS error FROM o),
e AS (SELECT model_version, month, truth AS label, (pred = truth)::INT AS tp, (pred <> truth)::INT AS miss FROM r WHERE truth IS NOT NULL
      UNION ALL SELECT model_version, month, pred, 0, 1 FROM r WHERE truth <> pred),
f AS (SELECT model_version, month, label, 2 * sum(tp) / (2 * sum(tp) + sum(miss)) AS f1 FROM e GROUP BY ALL),
m AS (SELECT model_version, month, avg(f1) AS f1_macro FROM f GROUP BY ALL)
SELECT r.model_version, r.month, count(*) AS n_predictions, count(truth) AS n_matched, avg((pred = truth)::INT) AS accuracy, any_value(f1_macro) AS f1_macro,
       avg((pred = 'Critical')::INT) FILTER (WHERE truth = 'Critical') AS recall_critical, avg(error) AS rul_mae
FROM r LEFT JOIN m USING (model_version, month) GROUP BY r.model_version, r.month
"""
