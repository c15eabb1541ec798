"""Gap filling and per-pump window features.

``clean_sequenced`` fills sensor gaps by position within each pump and then
fills channels a pump never reported with the fleet median. ``engineer`` adds
rolling means and sample stds over 4/12/24 rows, lags 1-3 (first rows take
the pump's first value), first differences, percent changes, interaction
products and the machine-model code. All window expressions share one
(pump, chunk) window spec, so they run in one Window operator after one
shuffle; see :mod:`pumpwatch.operators.sequence` for hot-pump splitting.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.operators.encode import code_of, fitted_labels
from pumpwatch.operators.quantiles import grouped_quantiles
from pumpwatch.operators.readings import nan_as_null, with_pump_and_time
from pumpwatch.operators.sequence import CHUNK_ROWS, SINGLE_CHUNK, interpolated, sequence_rows, window_features
from pumpwatch.schemas import CHANNELS, INTERACTIONS, LAG_ROWS, READING_COLUMNS, ROLLING_ROWS
from pumpwatch.session import fresh_path, shared_dir

SEQ_COLUMNS = ["_chunk", "_lrank", "_pos", "_n", "_first_chunk", "_halo_targets"]


@contextmanager
def fixed_partitions(spark: SparkSession):
    """Plan jobs without adaptive execution: a pump's partition stays where its hash puts it."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The checkpoint job is planned without adaptive execution so the written frame
    keeps its hash partitioning (an adaptive plan reports unknown partitioning);
    later window passes on the same keys then need no second shuffle."""
    shared_dir(df.sparkSession)
    with fixed_partitions(df.sparkSession):
        return df.checkpoint(eager=True)


def channel_medians(df: DataFrame, channels: list[str]) -> dict[str, float | None]:
    """Exact median of each channel over all rows (NULLs ignored).

    Values surely below or above the median count as one value on their side, so few
    distinct values are shuffled."""
    near = df.agg(*[F.percentile_approx(c, [0.49, 0.51], 10_000).alias(c) for c in channels]).first()
    value = {c: F.least(F.greatest(F.col(c), F.lit(near[c][0])), F.lit(near[c][1])) if near[c] else F.col(c) for c in channels}
    # least and greatest skip NULLs
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.when(F.col(c).isNotNull(), value[c]).alias("v")) for c in channels])).alias("kv")
    ).select("kv.k", "kv.v")
    rows = grouped_quantiles(long, ["k"], "v", [0.5]).collect()
    found = {r["k"]: float(r["quantiles"][0]) for r in rows}
    return {c: found.get(c) for c in channels}


def clean_sequenced(raw: DataFrame, channels: list[str] = CHANNELS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Clean readings with sequencing columns kept (for window features).

    Rows need a pump and a time; re-sent copies are dropped; NaN reads as NULL.
    Gaps are interpolated by position between known neighbours (edges take the
    nearest known value); channels a pump never reported take the fleet median
    of the interpolated column. The interpolated frame is materialised once in
    the shared folder because the median needs passes over it.
    """
    base = nan_as_null(with_pump_and_time(raw))
    seq = sequence_rows(base, channels, chunk_rows=chunk_rows)
    filled = seq.select(
        *[interpolated(c).alias(c) if c in channels else F.col(c) for c in base.columns],
        *SEQ_COLUMNS,
    )
    filled = materialize(filled)
    medians = channel_medians(filled, channels)
    return filled.select(
        *[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) if c in channels and medians[c] is not None else F.col(c)
          for c in base.columns],
        *SEQ_COLUMNS,
    )


def clean_readings(raw: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Gap-filled clean readings with the telemetry columns."""
    return clean_sequenced(raw, chunk_rows=chunk_rows).select(*READING_COLUMNS)


def feature_columns(channels: list[str] = CHANNELS) -> list[str]:
    """Names of the engineered features, in table order."""
    names = []
    for c in channels:
        for n in ROLLING_ROWS:
            names += [f"{c}_mean_{n}", f"{c}_std_{n}"]
        names += [f"{c}_lag_{k}" for k in LAG_ROWS]
        names += [f"{c}_rate", f"{c}_pct"]
    return names + list(INTERACTIONS)


def window_exprs(channels: list[str], w) -> list:
    """Rolling, lag and change features of each channel over window spec ``w``."""
    out = []
    first_value = w.rowsBetween(Window.unboundedPreceding, 0)
    for c in channels:
        col = F.col(c)
        for n in ROLLING_ROWS:
            frame = w.rowsBetween(-(n - 1), 0)
            out.append(F.avg(col).over(frame).alias(f"{c}_mean_{n}"))
            out.append(F.coalesce(F.stddev_samp(col).over(frame), F.lit(0.0)).alias(f"{c}_std_{n}"))
        first = F.first(col).over(first_value)
        for k in LAG_ROWS:
            out.append(
                F.when(F.col("_pos") > k, F.lag(col, k).over(w))
                .when(F.col("_n") > k, first)
                .alias(f"{c}_lag_{k}")
            )
        prev = F.lag(col, 1).over(w)
        out.append(F.when(F.col("_pos") == 1, F.lit(0.0)).otherwise(F.coalesce(col - prev, F.lit(0.0))).alias(f"{c}_rate"))
        out.append(
            F.when(F.col("_pos") == 1, F.lit(0.0))
            .otherwise(F.coalesce(F.try_divide(col, prev) - 1, F.lit(0.0)))
            .alias(f"{c}_pct")
        )
    return out


def interaction_exprs() -> list:
    return [(F.col(a) * F.col(b)).alias(name) for name, (a, b) in INTERACTIONS.items()]


def engineer(
    seq: DataFrame, model_labels: list[str] | None = None, channels: list[str] = CHANNELS,
    key: str = "asset_id", ts: str = "reading_ts", tie: str = "reading_id",
) -> DataFrame:
    """Add all engineered features to a sequenced clean frame.

    ``model_labels`` are the fitted machine-model categories (code = index);
    when omitted they are fitted on ``seq`` itself. Unknown models get NULL.
    """
    if model_labels is None:
        model_labels = fitted_labels(seq, "machine_model")
    feats = window_features(seq, channels, lambda w: window_exprs(channels, w), key=key, ts=ts, tie=tie)
    base_cols = [c for c in seq.columns if c not in SEQ_COLUMNS]
    return feats.select(
        *base_cols,
        *[c for c in feature_columns(channels) if c not in INTERACTIONS],
        *interaction_exprs(),
        code_of(F.col("machine_model"), model_labels).alias("machine_model_code"),
    )


def store_features(raw: DataFrame, path: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Write the window features of all clean readings to ``path`` and read them back.

    Gap filling and features share one shuffle, and nothing else is stored. Channels a pump
    never reported are still NULL: their fleet median is known only once all gaps are filled.
    ``finished_features`` puts it in. ``_n`` counts the pump's readings; ``split`` marks its
    latest fifth as 'test'.
    """
    base = nan_as_null(with_pump_and_time(raw))
    seq = sequence_rows(base, CHANNELS, chunk_rows=chunk_rows)
    filled = seq.select(*[interpolated(c).alias(c) if c in CHANNELS else F.col(c) for c in base.columns], *SEQ_COLUMNS)
    if not seq.schema["_chunk"].metadata.get(SINGLE_CHUNK):
        # the borders of split pumps need further passes over these rows
        filled = materialize(filled)
    n_test = F.greatest(F.lit(1), F.floor(F.col("_n") * 0.2))
    split = F.when(F.col("_pos") > F.col("_n") - n_test, "test").otherwise("train")
    feats = window_features(filled.withColumn("split", split), CHANNELS, lambda w: window_exprs(CHANNELS, w))
    # readings are few bytes before the windows widen them: merged partitions would be too few
    with fixed_partitions(raw.sparkSession):
        feats.drop(*[c for c in SEQ_COLUMNS if c != "_n"]).write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def missing_channel_medians(stored: DataFrame) -> dict[str, float | None]:
    """The fleet median of every channel that some pump in ``stored`` never reported."""
    gaps = stored.agg(*[F.max(F.col(c).isNull()).alias(c) for c in CHANNELS]).first()
    missing = [c for c in CHANNELS if gaps[c]]
    return channel_medians(stored, missing) if missing else {}


def finished_features(stored: DataFrame, model_labels: list[str], medians: dict[str, float | None]) -> DataFrame:
    """``stored`` with never reported channels at ``medians``, plus interactions and the model code."""
    steady = {}
    for c, m in medians.items():
        if m is None:
            continue
        never = F.col(c).isNull()
        steady[c] = F.coalesce(F.col(c), F.lit(m))
        for n in ROLLING_ROWS:
            steady[f"{c}_mean_{n}"] = F.when(never, F.lit(m)).otherwise(F.col(f"{c}_mean_{n}"))
        for k in LAG_ROWS:
            steady[f"{c}_lag_{k}"] = F.when(never & (F.col("_n") > k), F.lit(m)).otherwise(F.col(f"{c}_lag_{k}"))
    filled = stored.select(*[steady[c].alias(c) if c in steady else F.col(c) for c in stored.columns if c != "_n"])
    return filled.select("*", *interaction_exprs(), code_of(F.col("machine_model"), model_labels).alias("machine_model_code"))


def engineer_features(raw: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Clean telemetry plus the full feature set, one row per clean reading, kept in the shared folder."""
    stored = store_features(raw, fresh_path(raw.sparkSession, "features"), chunk_rows)
    out = finished_features(stored, fitted_labels(stored, "machine_model"), missing_channel_medians(stored))
    cols = [c for c in READING_COLUMNS if c != "ingested_at"] + feature_columns() + ["machine_model_code"]
    return out.select(*cols)
