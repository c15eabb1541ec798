"""Exact quantiles (linear interpolation between order statistics) per group.

Values are counted first, so repeated values travel once per task. Running sums of the
counts, split over many tasks whatever the size of a group, tell which ranks each value
holds, and the few values that hold a wanted rank are picked out. No group is ever in
one task, and no step depends on how large the data is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.operators.prefix import grouped_running_sum
from pumpwatch.session import shared_dir

# Ranks in a sketch are off by at most this share of the rows.
SKETCH = 1 / 1000


def quantiles_from_counts(
    counts: DataFrame, group_cols: list[str], value_col: str, count_col: str, probs: list[float], out_col: str = "quantiles"
) -> DataFrame:
    """One row per group of ``counts`` (group, value, count): ``out_col`` with the exact quantiles at ``probs``, and ``n``."""
    rows = counts.select(*group_cols, F.col(value_col).cast("double").alias("_v"), F.col(count_col).alias("_c"))
    ranked = grouped_running_sum(rows, group_cols, "_v", ["_c"])
    place = [F.lit(float(q)) * (F.col("tot__c") - 1) for q in probs]
    wanted = F.array(*[
        F.struct(F.lit(2 * i + upper).alias("i"), (F.ceil(p) if upper else F.floor(p)).cast("long").alias("rank"))
        for i, p in enumerate(place) for upper in (0, 1)
    ])
    held = F.filter(wanted, lambda w: (w["rank"] >= F.col("cum__c") - F.col("_c")) & (w["rank"] < F.col("cum__c")))
    picked = ranked.select(*group_cols, F.col("tot__c").alias("n"), "_v", F.explode(held).alias("_w"))
    ends = picked.groupBy(*group_cols, "n").agg(F.sort_array(F.collect_list(F.struct("_w.i", "_v"))).alias("_x"))
    out = []
    for i, q in enumerate(probs):
        low, high = F.col("_x")[2 * i]["_v"], F.col("_x")[2 * i + 1]["_v"]
        at = F.lit(float(q)) * (F.col("n") - 1)
        out.append(F.when(low == high, low).otherwise(low + (high - low) * (at - F.floor(at))))
    return ends.select(*group_cols, F.array(*out).alias(out_col), "n")


def grouped_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], out_col: str = "quantiles") -> DataFrame:
    """One row per group with ``out_col`` = array of the exact quantiles at ``probs``
    (NULLs ignored; position 1 + q(n-1), linear interpolation), plus ``n``."""
    return quantiles_from_counts(_value_counts(df.withColumn("_v", F.col(value_col).cast("double")), group_cols), group_cols, "_v", "_c", probs, out_col)


def _value_counts(vals: DataFrame, group_cols: list[str]) -> DataFrame:
    return vals.where(F.col("_v").isNotNull()).groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))


def order_statistics(vals: DataFrame, group_cols: list[str], ranks: DataFrame) -> DataFrame:
    """Exact k-th smallest ``_v`` (0-based ``rank``) per group, as (group..., rank, x), for every
    (group, rank) in ``ranks`` that the group has."""
    ranked = grouped_running_sum(_value_counts(vals, group_cols), group_cols, "_v", ["_c"])
    wanted = ranks.groupBy(*group_cols).agg(F.collect_set("rank").alias("_ranks"))
    held = F.filter("_ranks", lambda r: (r >= F.col("cum__c") - F.col("_c")) & (r < F.col("cum__c")))
    return ranked.join(wanted, group_cols).select(*group_cols, F.explode(held).alias("rank"), F.col("_v").alias("x"))


def quantiles_of(df: DataFrame, value_col: str, probs: list[float]) -> list[float] | None:
    """Exact quantiles of one column as Python floats (a handful of numbers)."""
    row = grouped_quantiles(df.withColumn("_g", F.lit(0)), ["_g"], value_col, probs).first()
    return None if row is None else [float(x) for x in row["quantiles"]]


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float]]:
    """Exact quantiles at ``probs`` of many columns without NULLs; empty where ``df`` has no rows.

    A sketch tells between which values each wanted rank lies. One pass counts the values outside
    these spans, and only those inside, a few in a hundred, are shuffled and ordered.
    """
    shared_dir(df.sparkSession)
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    around = [min(max(q + side * 3 * SKETCH, 0.0), 1.0) for q in probs for side in (-1, 1)]
    found = values.agg(F.count(F.lit(1)), *[F.percentile_approx(f"c{i}", around, round(1 / SKETCH)) for i in range(len(cols))]).first()
    n = found[0]
    if not n:
        return {}
    # even numbers of limits below a value: it lies outside all spans; overlapping spans are one
    limits = [np.array(_joined(own)) for own in found[1:]]

    def counted(batches):
        outside = [np.zeros(len(own) + 1, np.int64) for own in limits]
        for batch in batches:
            for i, (own, column) in enumerate(zip(limits, batch.columns)):
                x = column.to_numpy(zero_copy_only=False)
                place = np.searchsorted(own[::2], x, "right") + np.searchsorted(own[1::2], x, "left")
                inside = place % 2 == 1
                outside[i] += np.bincount(place[~inside], minlength=len(own) + 1)
                held, times = np.unique(x[inside], return_counts=True)
                yield rows(i, np.searchsorted(own[::2], held, "right") * 2 - 1, held, times)
        for i, times in enumerate(outside):
            yield rows(i, np.arange(len(times)), np.zeros(len(times)), times)

    def rows(i, place, value, times):
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(place), i)), pa.array(place), pa.array(value), pa.array(times)], ["col", "place", "value", "times"])

    table = values.mapInArrow(counted, "col long, place long, value double, times long").where("times > 0")
    table = table.groupBy("col", "place", "value").agg(F.sum("times").alias("times")).checkpoint()
    sizes = {(r["col"], r["place"]): r["times"] for r in table.groupBy("col", "place").agg(F.sum("times").alias("times")).collect()}
    wanted, missed = [], False
    for i, own in enumerate(limits):
        ends = np.cumsum([sizes.get((i, place), 0) for place in range(len(own) + 1)])
        for rank in {rank for q in probs for rank in (math.floor(q * (n - 1)), math.ceil(q * (n - 1)))}:
            place = int(np.searchsorted(ends, rank, "right"))
            missed |= place % 2 == 0
            wanted.append((i, place, rank, rank - int(ends[place - 1] if place else 0)))
    if missed:
        # a sketch that was further off than it says
        return {c: quantiles_of(df, c, probs) for c in cols}
    ranks = df.sparkSession.createDataFrame(wanted, "col long, place long, whole_rank long, rank long")
    ranked = grouped_running_sum(table.where("place % 2 = 1"), ["col", "place"], "value", ["times"])
    picked = ranked.join(F.broadcast(ranks), ["col", "place"]).where("rank >= cum_times - times AND rank < cum_times")
    at = {(r["col"], r["whole_rank"]): r["value"] for r in picked.select("col", "whole_rank", "value").collect()}

    def quantile(i: int, q: float) -> float:
        place = q * (n - 1)
        low, high = at[i, math.floor(place)], at[i, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {c: [quantile(i, q) for q in probs] for i, c in enumerate(cols)}


def _joined(limits: list[float]) -> list[float]:
    """Spans (low, high, low, high, ...) in order, those that touch or overlap as one."""
    out: list[float] = []
    for low, high in zip(limits[::2], limits[1::2]):
        if out and low <= out[-1]:
            out[-1] = max(out[-1], high)
        else:
            out += [low, high]
    return out
