"""Per-pump row sequencing that stays parallel when one pump holds a large share of rows.

Row-count windows (rolling over the last N readings, lags, position-based
interpolation) need each pump's rows in (time, id) order. Partitioning a
window by pump alone puts a hot pump in a single task. Instead:

1. Per-pump counts are aggregated (partial aggregation, no skew).
   Pumps with more than ``chunk_rows`` rows are *hot*; their rows are split at time
   quantiles into chunks of about ``chunk_rows`` rows, however unevenly readings come
   in. The hot-pump table and its cuts are bounded by
   total_rows / chunk_rows rows (``chunk_rows`` is raised until at most
   ``max_hot_pumps`` qualify), so it is broadcast under a proven size bound.
2. One window pass partitioned by (pump, chunk) drops re-sent copies and ranks
   rows inside the chunk. A small per-chunk table (row counts, first/last known
   value per channel) turns local ranks into pump-wide positions and carries the
   last/next known values across chunk borders for interpolation.
3. Window features reuse the (pump, chunk) partitioning. Only the first
   ``LOOKBACK`` rows of a non-first chunk need rows of earlier chunks; those few
   rows and their predecessors form a small halo frame that is windowed on its
   own and replaces them, so the large frame is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per chunk of a hot pump.
CHUNK_ROWS = 2_000_000
# Upper bound on the number of hot pumps (bounds the broadcast pump table).
MAX_HOT_PUMPS = 100_000
# Rows before the current one a feature may look at (24-row window minus one).
LOOKBACK = 23
# Column-metadata flag on ``_chunk``: every pump is a single chunk.
SINGLE_CHUNK = "single_chunk"


def _chunk_ids(df: DataFrame, key: str, ts: str, chunk_rows: int, max_hot: int) -> tuple[DataFrame, bool]:
    """Attach ``_chunk`` (0 for ordinary pumps, time chunk for hot pumps); report whether any pump is hot."""
    ts_us = F.unix_micros(F.col(ts))
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("_cnt"))
    # total rows decide how large a chunk must be so that few pumps are hot
    figures = stats.agg(F.sum("_cnt"), F.max("_cnt")).first()
    total, largest = int(figures[0] or 0), int(figures[1] or 0)
    chunk_rows = max(int(chunk_rows), -(-total // max_hot) if total else 1)
    if largest <= chunk_rows:
        # no pump is split: recorded on the column so window passes can skip the halo branch
        return df.withColumn("_chunk", F.lit(0).cast("long").alias("_chunk", metadata={SINGLE_CHUNK: True})), False
    hot = stats.where(F.col("_cnt") > chunk_rows)
    # time quantiles fine enough for the largest pump; smaller ones use every few of them
    parts = -(-largest // chunk_rows)
    step = F.greatest(F.lit(1), F.floor(F.lit(parts) * F.lit(chunk_rows) / F.col("_cnt"))).cast("int")
    shares = [i / parts for i in range(1, parts)]
    cuts = df.join(F.broadcast(hot), key).groupBy(key, "_cnt").agg(F.percentile_approx(ts_us, shares, 20 * parts).alias("_all")).select(
        key, F.array_distinct(F.filter("_all", lambda cut, at: (at + 1) % step == 0)).alias("_cuts")
    )
    tagged = df.join(F.broadcast(cuts), key, "left").withColumn(
        "_chunk", F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut < ts_us))).cast("long")
    ).drop("_cuts")
    return tagged, True


def sequence_rows(
    df: DataFrame,
    carry_cols: list[str],
    key: str = "asset_id",
    ts: str = "reading_ts",
    tie: str = "reading_id",
    dedup: bool = True,
    chunk_rows: int = CHUNK_ROWS,
    max_hot: int = MAX_HOT_PUMPS,
) -> DataFrame:
    """Order each pump's rows by (ts, tie) and number them.

    Adds ``_chunk``, ``_lrank`` (rank in chunk), ``_pos`` (1-based position in the
    pump), ``_n`` (rows of the pump), ``_first_chunk`` (bool), ``_halo_targets``
    (chunks that need this row as history) and, for each carry column ``c``,
    ``_prev_c`` / ``_next_c``: the nearest non-null (pos, value) at or before /
    at or after the row, across chunk borders. With ``dedup`` rows repeating
    the previous row's ``tie`` are dropped (re-sent copies share time and id).
    """
    tagged, any_hot = _chunk_ids(df, key, ts, chunk_rows, max_hot)
    w = Window.partitionBy(key, "_chunk").orderBy(ts, tie)
    if dedup:
        tagged = tagged.withColumn("_prev_tie", F.lag(tie, 1).over(w)).where(
            F.col("_prev_tie").isNull() | (F.col("_prev_tie") != F.col(tie))
        ).drop("_prev_tie")
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    # nearest known value at or after a row: a running frame over the reversed order
    # (a (current, unbounded following) frame would be re-aggregated for every row)
    after = Window.partitionBy(key, "_chunk").orderBy(F.col(ts).desc(), F.col(tie).desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = tagged.withColumn("_lrank", F.row_number().over(w))
    # nearest known (rank, value) before and after each row, as scalar pairs (cheaper than
    # struct aggregates); all "before" columns share one ordered pass, all "after" columns
    # one pass over the reversed order, so the chunk is re-sorted only once
    def known_rank(c):
        return F.when(F.col(c).isNotNull(), F.col("_lrank"))

    local = ranked.select(
        "*",
        *[x for c in carry_cols for x in (
            F.last(known_rank(c), ignorenulls=True).over(before).alias(f"_lpp_{c}"),
            F.last(F.col(c), ignorenulls=True).over(before).alias(f"_lpv_{c}"),
        )],
    )
    local = local.select(
        "*",
        *[x for c in carry_cols for x in (
            F.last(known_rank(c), ignorenulls=True).over(after).alias(f"_lnp_{c}"),
            F.last(F.col(c), ignorenulls=True).over(after).alias(f"_lnv_{c}"),
        )],
    )
    for c in carry_cols:
        local = local.withColumn(
            f"_lp_{c}", F.when(F.col(f"_lpp_{c}").isNotNull(), F.struct(F.col(f"_lpp_{c}").alias("p"), F.col(f"_lpv_{c}").alias("v")))
        ).withColumn(
            f"_ln_{c}", F.when(F.col(f"_lnp_{c}").isNotNull(), F.struct(F.col(f"_lnp_{c}").alias("p"), F.col(f"_lnv_{c}").alias("v")))
        ).drop(f"_lpp_{c}", f"_lpv_{c}", f"_lnp_{c}", f"_lnv_{c}")

    if not any_hot:
        # every pump is one chunk: positions and sizes come from the same window pass
        out = local.withColumn("_pos", F.col("_lrank")).withColumn(
            "_n", F.count(F.lit(1)).over(Window.partitionBy(key, "_chunk")).cast("long")
        ).withColumn("_first_chunk", F.lit(True)).withColumn(
            "_halo_targets", F.array().cast("array<bigint>")
        )
        for c in carry_cols:
            out = out.withColumnRenamed(f"_lp_{c}", f"_prev_{c}").withColumnRenamed(f"_ln_{c}", f"_next_{c}")
        return out

    # per-chunk table: row count and first/last known (rank, value) per carry column
    aggs = [F.count(F.lit(1)).alias("_c")]
    for c in carry_cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col("_lrank").alias("p"), F.col(c).alias("v")))
        aggs += [F.max(known).alias(f"_cl_{c}"), F.min(known).alias(f"_cf_{c}")]
    chunks = ranked.groupBy(key, "_chunk").agg(*aggs)
    wc = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.withColumn(
        "_offset", F.coalesce(F.sum("_c").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")
    ).withColumn("_n", F.sum("_c").over(wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).cast("long"))
    chunks = chunks.withColumn("_start", F.col("_offset") + 1).withColumn("_end", F.col("_offset") + F.col("_c"))
    # later chunks whose first rows look back into this chunk
    later = F.collect_list(F.struct(F.col("_chunk").alias("chunk"), F.col("_start").alias("start"))).over(
        wc.rowsBetween(1, LOOKBACK + 1)
    )
    chunks = chunks.withColumn("_later", later)
    chunks = chunks.withColumn(
        "_later", F.filter("_later", lambda s: s["start"] - LOOKBACK <= F.col("_end"))
    )
    for c in carry_cols:
        glast = F.when(
            F.col(f"_cl_{c}").isNotNull(),
            F.struct((F.col(f"_cl_{c}.p") + F.col("_offset")).alias("p"), F.col(f"_cl_{c}.v").alias("v")),
        )
        gfirst = F.when(
            F.col(f"_cf_{c}").isNotNull(),
            F.struct((F.col(f"_cf_{c}.p") + F.col("_offset")).alias("p"), F.col(f"_cf_{c}.v").alias("v")),
        )
        chunks = chunks.withColumn(
            f"_cp_{c}", F.last(glast, ignorenulls=True).over(wc.rowsBetween(Window.unboundedPreceding, -1))
        ).withColumn(
            f"_cn_{c}",
            F.last(gfirst, ignorenulls=True).over(
                Window.partitionBy(key).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    chunk_cols = [key, "_chunk", "_offset", "_n", "_later"] + [
        x for c in carry_cols for x in (f"_cp_{c}", f"_cn_{c}")
    ]
    joined = local.join(chunks.select(*chunk_cols), [key, "_chunk"])
    out = joined.withColumn("_pos", F.col("_offset") + F.col("_lrank")).withColumn(
        "_first_chunk", F.col("_offset") == 0
    ).withColumn("_halo_targets", F.transform(F.filter("_later", lambda s: F.col("_pos") >= s["start"] - LOOKBACK), lambda s: s["chunk"]))
    for c in carry_cols:
        lp = F.col(f"_lp_{c}")
        ln = F.col(f"_ln_{c}")
        out = out.withColumn(
            f"_prev_{c}",
            F.when(lp.isNotNull(), F.struct((lp["p"] + F.col("_offset")).alias("p"), lp["v"].alias("v"))).otherwise(
                F.col(f"_cp_{c}")
            ),
        ).withColumn(
            f"_next_{c}",
            F.when(ln.isNotNull(), F.struct((ln["p"] + F.col("_offset")).alias("p"), ln["v"].alias("v"))).otherwise(
                F.col(f"_cn_{c}")
            ),
        )
    drop = ["_offset", "_later"] + [x for c in carry_cols for x in (f"_lp_{c}", f"_ln_{c}", f"_cp_{c}", f"_cn_{c}")]
    return out.drop(*drop)


def interpolated(c: str) -> Column:
    """Value of ``c`` filled by position between the nearest known neighbours;
    leading gaps take the next known value, trailing gaps the last known one."""
    v, prev, nxt, pos = F.col(c), F.col(f"_prev_{c}"), F.col(f"_next_{c}"), F.col("_pos")
    between = prev["v"] + (nxt["v"] - prev["v"]) * (pos - prev["p"]) / (nxt["p"] - prev["p"])
    return F.coalesce(
        v,
        F.when(prev.isNull(), nxt["v"]).when(nxt.isNull(), prev["v"]).otherwise(between),
    )


def window_features(
    seq: DataFrame,
    channels: list[str],
    feature_exprs,
    key: str = "asset_id",
    ts: str = "reading_ts",
    tie: str = "reading_id",
) -> DataFrame:
    """Apply row-window feature expressions to a sequenced frame.

    ``feature_exprs(w)`` returns a list of named columns for the window spec
    ``w`` (ordered by position). Rows whose window crosses into an earlier
    chunk are recomputed from a small halo frame, so results equal one window
    over each whole pump.
    """
    w_main = Window.partitionBy(key, "_chunk").orderBy(ts, tie)
    main = seq.select("*", *feature_exprs(w_main))
    if seq.schema["_chunk"].metadata.get(SINGLE_CHUNK):
        return main
    boundary = (~F.col("_first_chunk")) & (F.col("_lrank") <= LOOKBACK)
    main = main.where(~boundary)

    own = seq.where(boundary).withColumn("_target", F.col("_chunk"))
    borrowed = seq.where(F.size("_halo_targets") > 0).withColumn("_target", F.explode("_halo_targets"))
    halo = own.unionByName(borrowed)
    w_halo = Window.partitionBy(key, "_target").orderBy("_pos")
    fixed = halo.select("*", *feature_exprs(w_halo)).where(F.col("_target") == F.col("_chunk")).drop("_target")
    return main.unionByName(fixed)
