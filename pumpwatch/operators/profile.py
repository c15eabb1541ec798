"""Data-quality checks and profiles of telemetry tables.

Every report is an aggregation with map-side combine; per-column reports
read all columns in one pass and unpivot the single result row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pumpwatch.operators.encode import fold_state
from pumpwatch.operators.quantiles import grouped_quantiles
from pumpwatch.operators.readings import count_if
from pumpwatch.schemas import CHANNELS, KNOWN_STATES, VALID_RANGES


def _is_double(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _missing(df: DataFrame, c: str):
    col = F.col(c)
    return col.isNull() | F.isnan(col) if _is_double(df, c) else col.isNull()


def long_channels(df: DataFrame, channels: list[str] = CHANNELS, keep: list[str] | None = None) -> DataFrame:
    """(``keep``..., column_name, value) rows for each channel, NULL values dropped."""
    keep = keep or []
    return df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in channels])).alias("kv"),
    ).select(*keep, "kv.column_name", "kv.value").where(F.col("value").isNotNull())


def missing_report(df: DataFrame) -> DataFrame:
    """Missing cells per column (NaN counts for doubles) and a '__total__' row; n_rows on each."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    agg = agg.withColumn("_total", sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0).cast("long")))
    pairs = [(c, f"_m{i}") for i, c in enumerate(cols)] + [("__total__", "_total")]
    return agg.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(v).alias("n_missing")) for k, v in pairs])).alias("kv"),
    ).select("kv.column_name", "kv.n_missing", F.col("_rows").alias("n_rows"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, rows repeating an earlier identical row (nulls and NaN equal), rows left."""
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    n_distinct = df.distinct().agg(F.count(F.lit(1)).alias("n_after"))
    return n_rows.crossJoin(n_distinct).select(
        "n_rows", (F.col("n_rows") - F.col("n_after")).alias("n_duplicates"), "n_after"
    )


def unknown_states(df: DataFrame, state_col: str = "failure_state") -> DataFrame:
    s = F.col(state_col)
    return df.where(s.isNull() | ~s.isin(*KNOWN_STATES)).groupBy(s.alias("state")).agg(F.count(F.lit(1)).alias("n_rows"))


def validation_report(df: DataFrame, state_col: str = "failure_state") -> tuple[DataFrame, DataFrame]:
    """Training-readiness report (one row) and a ten-row preview."""
    cols = df.columns
    s = F.col(state_col)
    unknown = F.when(s.isNull(), F.lit("nan")).when(~s.isin(*KNOWN_STATES), s)
    figures = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum((count_if(_missing(df, c)) for c in cols), F.lit(0).cast("long")).alias("n_missing"),
        F.array_sort(F.collect_set(unknown)).alias("unknown_states"),
    )
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    both = figures.crossJoin(distinct).withColumn("n_duplicates", F.col("n_rows") - F.col("_distinct"))
    errors = F.when(
        F.size("unknown_states") > 0,
        F.array(F.concat(F.lit("Unrecognized Failure_State value(s): "), F.array_join("unknown_states", ", "))),
    ).otherwise(F.array().cast("array<string>"))
    warnings = F.filter(
        F.array(
            F.when(F.col("n_missing") > 0, F.concat(F.col("n_missing").cast("string"), F.lit(" missing value(s) found across the dataset (will be imputed)."))),
            F.when(F.col("n_duplicates") > 0, F.concat(F.col("n_duplicates").cast("string"), F.lit(" duplicate row(s) found (will be dropped)."))),
        ),
        lambda x: x.isNotNull(),
    )
    report = both.select(
        (F.size(errors) == 0).alias("is_valid"),
        "n_rows",
        F.lit(len(cols)).cast("int").alias("n_cols"),
        "n_missing",
        "n_duplicates",
        "unknown_states",
        errors.alias("errors"),
        warnings.alias("warnings"),
    )
    return report, df.limit(10)


def range_violations(df: DataFrame) -> DataFrame:
    """Per channel: valid bounds, rows outside them and sorted distinct bad values."""
    long = long_channels(df).where(~F.isnan("value"))
    bounds = df.sparkSession.createDataFrame(
        [(c, lo, hi) for c, (lo, hi) in VALID_RANGES.items()], "column_name string, lo double, hi double"
    )
    bad = long.join(F.broadcast(bounds), "column_name").where((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
    return bad.groupBy("column_name", "lo", "hi").agg(
        F.count(F.lit(1)).alias("n_bad"), F.array_sort(F.collect_set("value")).alias("bad_values")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: ordinal, Spark type, non-null count, exact distinct count, null share."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)],
        *[F.count_distinct(F.col(c)).alias(f"_nd{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("n_non_null"),
            F.col(f"_nd{i}").alias("n_distinct"),
        )
        for i, c in enumerate(cols)
    ]
    return agg.select("_rows", F.explode(F.array(*entries)).alias("e")).select(
        "e.ordinal", "e.column_name", "e.data_type", "e.n_non_null", "e.n_distinct",
        (F.lit(1.0) - F.col("e.n_non_null") / F.col("_rows")).alias("null_share"),
    )


def asset_profile(clean: DataFrame) -> DataFrame:
    """Fleet size, time span and spread of readings per pump (one row)."""
    per_pump = clean.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"), F.min("reading_ts").alias("t0"), F.max("reading_ts").alias("t1"))
    figures = per_pump.agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
        F.min("n").alias("min_readings"),
        F.max("n").alias("max_readings"),
        F.count_distinct("n").alias("n_distinct_sizes"),
        F.sum("n").alias("n_rows"),
    )
    median = grouped_quantiles(per_pump.withColumn("_g", F.lit(0)), ["_g"], "n", [0.5]).select(
        F.col("quantiles")[0].alias("median_readings")
    )
    return figures.crossJoin(median).select(
        "n_assets", "first_ts", "last_ts", "min_readings", "max_readings", "median_readings", "n_distinct_sizes", "n_rows"
    )


def value_counts(clean: DataFrame, order: list[str] = KNOWN_STATES, col: str = "failure_state") -> DataFrame:
    """Rows per value in a fixed order, zero for absent values; share of all rows."""
    spark = clean.sparkSession
    wanted = spark.createDataFrame([(i + 1, v) for i, v in enumerate(order)], "position int, state string")
    counts = clean.groupBy(F.col(col).alias("state")).agg(F.count(F.lit(1)).alias("n"))
    total = clean.agg(F.count(F.lit(1)).alias("_total"))
    return wanted.join(F.broadcast(counts.where(F.col("state").isin(*order))), "state", "left").crossJoin(total).select(
        "position", "state", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"),
        (F.coalesce(F.col("n"), F.lit(0)) / F.col("_total")).alias("share"),
    )


QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]


def describe_channels(clean: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """count, mean, sample std, min, quartiles, max per channel."""
    long = long_channels(clean, channels)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = grouped_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75]).drop("n")
    return moments.join(q, "column_name").select(
        "column_name", "n", "mean", "std", "min",
        F.col("quantiles")[0].alias("p25"), F.col("quantiles")[1].alias("p50"), F.col("quantiles")[2].alias("p75"), "max",
    )


def state_ranges(clean: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """Min/max/non-null count of each channel per raw failure state."""
    agg = clean.groupBy("failure_state").agg(
        *[x for c in channels for x in (F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__n"))]
    )
    return agg.select(
        "failure_state",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"), F.col(f"{c}__n").alias("n"))
            for c in channels
        ])).alias("e"),
    ).select("failure_state", "e.column_name", "e.min", "e.max", "e.n")


def corr_matrix(clean: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-null; NULL when
    fewer than two rows or a side is constant. One aggregation pass of co-moments."""
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a))
        y = F.when(both, F.col(b))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.covar_samp(x, y).alias(f"c{i}"),
            F.stddev_samp(x).alias(f"sx{i}"),
            F.stddev_samp(y).alias(f"sy{i}"),
        ]
    row = clean.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        r = F.when(
            (F.col(f"n{i}") >= 2) & (F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0),
            F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"c{i}") / (F.col(f"sx{i}") * F.col(f"sy{i}")))),
        )
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r"), F.col(f"n{i}").alias("n_pairs")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r"), F.col(f"n{i}").alias("n_pairs")))
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def histogram(clean: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width bins over each column's [min, max]; last bin closed; all bins listed."""
    spark = clean.sparkSession
    long = long_channels(clean, list(bins))
    spec = spark.createDataFrame([(c, k) for c, k in bins.items()], "column_name string, k int")
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0")).join(F.broadcast(spec), "column_name")
    width = (F.col("hi0") - F.col("lo0")) / F.col("k")
    b = F.when(F.col("hi0") == F.col("lo0"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo0")) / width).cast("int") + 1, F.col("k"))
    )
    counts = long.join(F.broadcast(ranges), "column_name").groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("column_name", "lo0", "hi0", "k", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    w = (F.col("hi0") - F.col("lo0")) / F.col("k")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin",
        (F.col("lo0") + (F.col("bin") - 1) * w).alias("lo"),
        F.when(F.col("bin") == F.col("k"), F.col("hi0")).otherwise(F.col("lo0") + F.col("bin") * w).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def _fences(clean: DataFrame, channels: list[str]) -> tuple[DataFrame, DataFrame]:
    long = long_channels(clean, channels)
    q = grouped_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75]).select(
        "column_name", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"), "n"
    )
    q = q.withColumn("lower_fence", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "upper_fence", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    return long, q


def iqr_outliers(clean: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    long, q = _fences(clean, channels)
    cnt = long.join(F.broadcast(q.select("column_name", "lower_fence", "upper_fence")), "column_name").groupBy("column_name").agg(
        count_if((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("n_outliers")
    )
    return q.join(cnt, "column_name").select(
        "column_name", "q1", "q3", "lower_fence", "upper_fence", "n_outliers", "n", (F.col("n_outliers") / F.col("n")).alias("share")
    )


def box_stats(clean: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    long, q = _fences(clean, channels)
    lo, hi = F.col("lower_fence"), F.col("upper_fence")
    agg = long.join(F.broadcast(q.select("column_name", "lower_fence", "upper_fence")), "column_name").groupBy("column_name").agg(
        F.min(F.when(F.col("value") >= lo, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi, F.col("value"))).alias("whisker_high"),
        count_if((F.col("value") < lo) | (F.col("value") > hi)).alias("n_outliers"),
    )
    return q.join(agg, "column_name").select("column_name", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def kde_by_state(clean: DataFrame, grid_points: int = 200) -> DataFrame:
    """Gaussian KDE of rul_hours per raw state on a shared grid (Scott bandwidth).

    Readings are first collapsed to (state, value, count), so the broadcast grid
    (200 points) meets distinct values rather than rows; densities are weighted
    sums with map-side partial aggregation."""
    rows = clean.where(F.col("rul_hours").isNotNull() & F.col("failure_state").isin(*KNOWN_STATES)).select(
        F.col("failure_state").alias("state"), F.col("rul_hours").alias("x_i")
    )
    values = rows.groupBy("state", "x_i").agg(F.count(F.lit(1)).alias("c"))
    rng = values.agg(F.min("x_i").alias("lo"), F.max("x_i").alias("hi"))
    stats = rows.groupBy("state").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x_i").alias("s")).where(
        (F.col("n") >= 2) & (F.col("s") > 0)
    ).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = rng.select(F.posexplode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("_p", "g")).crossJoin(rng).select(
        (F.col("g") + 1).alias("grid_index"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("g") / F.lit(grid_points - 1)).alias("x"),
    )
    joined = values.join(F.broadcast(stats), "state").crossJoin(F.broadcast(grid))
    z = (F.col("x") - F.col("x_i")) / F.col("h")
    dens = joined.groupBy("state", "grid_index", "x", "n", "h").agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("_s"))
    return dens.select(
        "state", F.col("grid_index").cast("int"), "x",
        (F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def channel_baseline(clean: DataFrame, state: str = "Normal", channels: list[str] = CHANNELS) -> DataFrame:
    """Mean, sample std and n of each channel over rows in ``state`` (the diagnosis baseline)."""
    long = long_channels(clean.where(F.col("failure_state") == state), channels)
    got = long.groupBy("column_name").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"), F.count("value").alias("n"))
    return got


def health_crosstab(scored: DataFrame) -> DataFrame:
    """Rows per (machine model, predicted state) and per (location, predicted state)."""
    both = scored.select(
        F.explode(F.array(
            F.struct(F.lit("machine_model").alias("dimension"), F.col("machine_model").alias("value")),
            F.struct(F.lit("location").alias("dimension"), F.col("location").alias("value")),
        )).alias("d"),
        F.col("failure_state_predicted").alias("state"),
    )
    return both.groupBy("d.dimension", "d.value", "state").agg(F.count(F.lit(1)).alias("n"))


def training_rows_by_pump(clean: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    labelled = F.col("rul_hours").isNotNull() & F.col("failure_state").isin(*KNOWN_STATES)
    null_cells = sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in channels), F.lit(0))
    agg = clean.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("n_rows"), count_if(labelled).alias("n_labelled"),
        F.min("reading_ts").alias("first_ts"), F.max("reading_ts").alias("last_ts"),
        F.sum(null_cells).alias("_null_cells"),
    )
    return agg.select(
        "asset_id", "n_rows", "n_labelled", "first_ts", "last_ts",
        (F.col("_null_cells") / (F.lit(len(channels)) * F.col("n_rows"))).alias("missing_share"),
        F.greatest(F.lit(1), F.floor(F.col("n_rows") * 0.2)).cast("long").alias("n_test"),
    )


def chi_square(clean: DataFrame, row_col: str = "location") -> DataFrame:
    """Chi-square independence test of ``row_col`` vs the folded health class."""
    health, _, _ = fold_state(F.col("failure_state"))
    rows = clean.select(F.col(row_col).alias("r"), health.alias("c")).where(F.col("r").isNotNull() & F.col("c").isNotNull())
    obs = rows.groupBy("r", "c").agg(F.count(F.lit(1)).alias("o"))
    rt = obs.groupBy("r").agg(F.sum("o").alias("rt"))
    ct = obs.groupBy("c").agg(F.sum("o").alias("ct"))
    n = obs.agg(F.sum("o").alias("n"), F.count_distinct("r").alias("nr"), F.count_distinct("c").alias("nc"))
    cells = rt.crossJoin(ct).join(obs, ["r", "c"], "left").crossJoin(n)
    e = F.col("rt") * F.col("ct") / F.col("n")
    stat = cells.groupBy("n", "nr", "nc").agg(F.sum(F.pow(F.coalesce(F.col("o"), F.lit(0)) - e, 2) / e).alias("statistic"))
    return stat.select(
        "statistic", ((F.col("nr") - 1) * (F.col("nc") - 1)).cast("int").alias("dof"), F.col("n").cast("long").alias("n")
    )


def chi2_sf(x: float, k: int) -> float:
    """Upper tail of the chi-square distribution (regularised upper incomplete gamma)."""
    if x is None or k is None or k <= 0:
        return None
    if x <= 0:
        return 1.0
    a = k / 2.0
    xx = x / 2.0
    gln = math.lgamma(a)
    if xx < a + 1.0:
        ap, s, d = a, 1.0 / a, 1.0 / a
        for _ in range(10000):
            ap += 1
            d *= xx / ap
            s += d
            if abs(d) < abs(s) * 1e-15:
                break
        return max(0.0, 1.0 - s * math.exp(-xx + a * math.log(xx) - gln))
    b = xx + 1.0 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(-xx + a * math.log(xx) - gln) * h


def binned_mi(clean: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """Mutual information (nats) of each channel's decile bin with the health class."""
    health, _, _ = fold_state(F.col("failure_state"))
    rows = clean.withColumn("_class", health).where(F.col("_class").isNotNull())
    long = long_channels(rows, channels, keep=["_class"])
    edges = grouped_quantiles(long, ["column_name"], "value", [i / 10 for i in range(1, 10)], "edges").drop("n")
    binned = long.join(F.broadcast(edges), "column_name").withColumn(
        "_bin", F.size(F.filter("edges", lambda e: e < F.col("value")))
    )
    joint = binned.groupBy("column_name", "_bin", "_class").agg(F.count(F.lit(1)).alias("nbc"))
    wb = Window.partitionBy("column_name", "_bin")
    wc = Window.partitionBy("column_name", "_class")
    wn = Window.partitionBy("column_name")
    j = joint.withColumn("nb", F.sum("nbc").over(wb)).withColumn("nc", F.sum("nbc").over(wc)).withColumn("n", F.sum("nbc").over(wn))
    term = (F.col("nbc") / F.col("n")) * F.ln(F.col("nbc") * F.col("n") / (F.col("nb") * F.col("nc")))
    mi = j.groupBy("column_name").agg(F.sum(term).alias("mi"), F.first("n").alias("n"))
    return mi.select("column_name", "mi", F.rank().over(Window.orderBy(F.desc("mi"))).cast("int").alias("rank"), F.col("n").cast("long"))
