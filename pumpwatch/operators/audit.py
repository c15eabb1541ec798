"""Audit-log reports: parsed inputs, recent records, filters, service metrics, live buffers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.functions.columns import (
    exclusive_percentile,
    exclusive_positions,
    format_report_time,
    logged_inputs_json,
    parse_audit_ts,
    render_in_zone,
    utc_date,
)
from pumpwatch.operators.prefix import grouped_running_sum
from pumpwatch.operators.readings import count_if
from pumpwatch.operators.rules import estimated_replacement
from pumpwatch.schemas import AUDIT_COLUMNS, AUDIT_INPUT_SCHEMA, CHANNEL_DISPLAY, CHANNELS, HEALTH_CLASSES

# Recent-window size of the service's live statistics.
RECENT = 500
MIN_P95_SAMPLES = 20


def with_inputs(audit: DataFrame) -> DataFrame:
    """Add ``inp`` (parsed input_features; NaN becomes NULL) and ``logged_ts`` (parsed logged_at)."""
    inp = F.from_json(F.col("input_features"), AUDIT_INPUT_SCHEMA, {"allowNonNumericNumbers": "true"})
    return audit.withColumn("inp", inp).withColumn("logged_ts", parse_audit_ts(F.col("logged_at")))


def next_audit_id(log: DataFrame) -> int:
    """A number above all audit_id in ``log``; one job at a time may append to a log."""
    return (log.agg(F.max("audit_id")).first()[0] or 0) + 1


def audit_rows(scored: DataFrame, *keep: str, first_id: int = 1, latency_ms: float | None = None) -> DataFrame:
    """Log rows of scored readings, as the audit reports read them, after the columns ``keep``.

    audit_id counts up from ``first_id`` with gaps; ``latency_ms`` is the run's time per row.
    """
    names = [CHANNEL_DISPLAY[c] for c in CHANNELS]
    inputs = F.struct(
        *[F.col(c).alias(n) for c, n in zip(CHANNELS, names)], F.col("machine_model").alias("Machine_Model"), F.col("location").alias("Location")
    )
    classes = F.array(*[F.lit(n) for n in HEALTH_CLASSES])
    return scored.select(
        *keep, (F.monotonically_increasing_id() + first_id).alias("audit_id"), render_in_zone(F.col("reading_ts"), "UTC", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("logged_at"), "asset_id",
        logged_inputs_json(inputs, names).alias("input_features"),
        (F.array_position(classes, F.col("failure_state_predicted")) - 1).cast("int").alias("predicted_class"),
        F.col("failure_state_predicted").alias("predicted_state"), "confidence", F.col("rul_hours_predicted").alias("rul_hours"),
        "model_version", F.lit(latency_ms).cast("double").alias("inference_latency_ms"),
    )


def audit_channel(c: str):
    v = F.col("inp")[CHANNEL_DISPLAY[c]]
    return F.nanvl(v, F.lit(None).cast("double"))


def audit_channels_long(audit: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., feature, value) for the four logged channels, NULL/NaN/absent dropped."""
    parsed = with_inputs(audit)
    return parsed.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), audit_channel(c).alias("value")) for c in CHANNELS])).alias("kv"),
    ).select(*keep, "kv.feature", "kv.value").where(F.col("value").isNotNull())


def live_buffer(audit: DataFrame, size: int = RECENT) -> DataFrame:
    """Per channel, the ``size`` non-null values with the greatest audit_id (a per-group top-k)."""
    long = audit_channels_long(audit, ["audit_id"])
    w = Window.partitionBy("feature").orderBy(F.desc("audit_id"))
    return long.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= size).select(
        "feature", "audit_id", "value", F.col("recency").cast("int")
    )


def recent(audit: DataFrame, limit: int = 100, asset_id: str | None = None) -> DataFrame:
    """Most recent records (limit clamped to 1..1000), optionally of one pump, with the match count."""
    limit = max(1, min(1000, int(limit)))
    rows = audit if asset_id is None else audit.where(F.col("asset_id") == asset_id)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return rows.orderBy(F.desc("audit_id")).limit(limit).crossJoin(total).select(*AUDIT_COLUMNS, "total")


def explore(audit: DataFrame, as_of, machine_model=None, location=None, state=None, start_date=None, end_date=None) -> DataFrame:
    """Parsed, filtered audit rows with display columns."""
    parsed = with_inputs(audit).withColumn("machine_model", F.coalesce(F.col("inp.Machine_Model"), F.lit(""))).withColumn(
        "location", F.coalesce(F.col("inp.Location"), F.lit(""))
    )
    if machine_model is not None:
        parsed = parsed.where(F.col("machine_model") == machine_model)
    if location is not None:
        parsed = parsed.where(F.col("location") == location)
    if state is not None:
        parsed = parsed.where(F.col("predicted_state") == state)
    day = utc_date(F.col("logged_ts"))
    if start_date is not None:
        parsed = parsed.where(F.col("logged_ts").isNull() | (day >= F.lit(start_date).cast("date")))
    if end_date is not None:
        parsed = parsed.where(F.col("logged_ts").isNull() | (day <= F.lit(end_date).cast("date")))
    return parsed.select(
        *AUDIT_COLUMNS, "machine_model", "location",
        F.when(F.col("logged_ts").isNull(), F.col("logged_at")).otherwise(format_report_time(F.col("logged_ts"))).alias("logged_at_ist"),
        estimated_replacement(as_of, F.col("rul_hours")).alias("estimated_replacement"),
    )


def version_scorecard(audit: DataFrame) -> DataFrame:
    """Per model version: counts, state mix, mean confidence, mean and exclusive p95 latency."""
    n = F.count(F.lit(1))
    agg = audit.groupBy("model_version").agg(
        n.alias("n"),
        (count_if(F.col("predicted_state") == "Normal") / n).alias("share_normal"),
        (count_if(F.col("predicted_state") == "Warning") / n).alias("share_warning"),
        (count_if(F.col("predicted_state") == "Critical") / n).alias("share_critical"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg("inference_latency_ms").alias("mean_latency_ms"),
    )
    p95 = _exclusive_p95_grouped(audit, ["model_version"], "inference_latency_ms")
    return agg.join(p95, "model_version", "left").select(
        "model_version", "n", "share_normal", "share_warning", "share_critical", "mean_confidence", "mean_latency_ms",
        F.when(F.col("n") >= MIN_P95_SAMPLES, F.col("p95")).alias("p95_latency_ms"),
    )


def _exclusive_p95_grouped(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Exclusive-method p95 per group without collecting a group: the two order
    statistics needed are located by rank over the (value, count) table, whose
    running counts are computed bucket-wise (see pumpwatch.operators.prefix)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, F.col(col).alias("x")).agg(F.count(F.lit(1)).alias("c"))
    cum = grouped_running_sum(counts, keys, "x", ["c"]).withColumnRenamed("cum_c", "cum").withColumnRenamed("tot_c", "n")
    j, frac = exclusive_positions(F.col("n"), 0.95)
    cum = cum.withColumn("_j", j).withColumn("_frac", frac)
    # value at 1-based rank r is the smallest x with cum >= r
    hit_j = (F.col("cum") - F.col("c") < F.col("_j")) & (F.col("cum") >= F.col("_j"))
    hit_j1 = (F.col("cum") - F.col("c") < F.col("_j") + 1) & (F.col("cum") >= F.col("_j") + 1)
    agg = cum.groupBy(*keys).agg(
        F.max(F.when(hit_j, F.col("x"))).alias("xj"), F.max(F.when(hit_j1, F.col("x"))).alias("xj1"),
        F.first("_frac").alias("frac"), F.first("n").alias("n_vals"),
    )
    return agg.select(*keys, F.when(F.col("n_vals") >= 2, F.col("xj") + (F.col("xj1") - F.col("xj")) * F.col("frac")).alias("p95"))


def metrics_snapshot(audit: DataFrame, n_requests: DataFrame, size: int = RECENT) -> DataFrame:
    """Service snapshot: request failure rate, prediction count, recent latency and confidence.

    ``n_requests`` has one row with ``total_requests`` and ``failed_requests``."""
    latest = audit.orderBy(F.desc("audit_id")).limit(size)
    lat = latest.agg(
        F.round(F.avg("inference_latency_ms"), 2).alias("avg_latency_ms"),
        F.array_sort(F.collect_list("inference_latency_ms")).alias("_lat"),
    )
    conf = audit.where(F.col("confidence").isNotNull()).orderBy(F.desc("audit_id")).limit(size).agg(
        F.round(F.avg("confidence"), 4).alias("avg_confidence")
    )
    count = audit.agg(F.count(F.lit(1)).alias("prediction_count"))
    return n_requests.crossJoin(count).crossJoin(lat).crossJoin(conf).select(
        "total_requests", "failed_requests",
        F.when(F.col("total_requests") > 0, F.round(F.col("failed_requests") / F.col("total_requests"), 4)).otherwise(F.lit(0.0)).alias("failure_rate"),
        "prediction_count", "avg_latency_ms",
        F.when(F.size("_lat") >= MIN_P95_SAMPLES, F.round(exclusive_percentile(F.col("_lat"), 0.95), 2)).alias("p95_latency_ms"),
        "avg_confidence",
    )


def daily_latency_p95(audit: DataFrame, size: int = RECENT) -> DataFrame:
    """Per UTC day, exclusive p95 over the latest ``size`` latencies of that day (bounded per-day top-k)."""
    parsed = audit.withColumn("logged_ts", parse_audit_ts(F.col("logged_at"))).where(F.col("logged_ts").isNotNull())
    parsed = parsed.withColumn("day", utc_date(F.col("logged_ts")))
    w = Window.partitionBy("day").orderBy(F.desc("audit_id"))
    top = parsed.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= size)
    agg = top.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("inference_latency_ms")).alias("_lat"))
    return agg.select(
        "day", "n",
        F.when(F.col("n") >= MIN_P95_SAMPLES, F.round(exclusive_percentile(F.col("_lat"), 0.95), 2)).alias("p95_latency_ms"),
    )


LATENCY_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2.5", "5", "+Inf"]
CONFIDENCE_BOUNDS = ["0.5", "0.6", "0.7", "0.8", "0.9", "0.95", "0.99", "1.0", "+Inf"]


def bucket_histograms(audit: DataFrame) -> DataFrame:
    """Cumulative bucket counts (le), sum and count of latency (s) and confidence."""
    def one(metric: str, value, bounds: list[str]) -> DataFrame:
        vals = audit.select(value.alias("v")).where(F.col("v").isNotNull())
        aggs = [F.sum("v").alias("total_sum"), F.count("v").alias("total_count")]
        for i, b in enumerate(bounds):
            cond = F.lit(True) if b == "+Inf" else (F.col("v") <= float(b))
            aggs.append(count_if(cond).alias(f"b{i}"))
        row = vals.agg(*aggs)
        return row.select(
            F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(b).alias("le"), F.col(f"b{i}").alias("count_le")) for i, b in enumerate(bounds)])).alias("e"),
            "total_sum", "total_count",
        ).select(F.lit(metric).alias("metric"), "e.le", "e.count_le", "total_sum", "total_count")

    return one("latency_seconds", F.col("inference_latency_ms") / 1000.0, LATENCY_BOUNDS).unionByName(
        one("confidence", F.col("confidence"), CONFIDENCE_BOUNDS)
    )
