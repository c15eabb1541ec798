"""Summaries of one day's readings that add up, so that any period's drift reference comes without the readings.

A summary holds a channel's count, mean, spread and extremes, and a sketch of its quantiles. Its
size has a bound whatever the day's readings. Readings that arrive later need no more than
another summary of their day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.columns import utc_date
from pumpwatch.operators.drift import DEGENERATE_PAD, EDGE_PROBS
from pumpwatch.schemas import CHANNELS

# With this size a sketch's ranks are off by about 0.3 %; it takes some tens of kilobytes.
SKETCH_SIZE = 1000

PERIOD_DAYS = 30


def daily_summaries(readings: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """(day, feature, n, mean, squares, least, greatest, sketch) per UTC date and channel of ``readings``.

    ``squares`` is the sum of squared distances from the mean. A channel without a value that
    day has a summary with n = 0. ``readings`` must hold no NaN.
    """
    def summary(c: str) -> Column:
        sketch = F.kll_sketch_agg_double(F.col(c), F.lit(SKETCH_SIZE))
        return F.struct(
            F.lit(c).alias("feature"), F.count(c).alias("n"), F.avg(c).alias("mean"), (F.var_pop(c) * F.count(c)).alias("squares"),
            F.min(c).alias("least"), F.max(c).alias("greatest"), sketch.alias("sketch"),
        )

    by_day = readings.groupBy(utc_date(F.col("reading_ts")).alias("day"))
    return by_day.agg(F.array(*map(summary, channels)).alias("all")).select("day", F.inline("all"))


# Bin shares are read off the sketch at this many even steps.
STEPS = 400


def rolling_references(summaries: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Per day in ``summaries`` and channel, the reference of the ``days`` days that end with it.

    (day, feature, bin_edges, bin_freq, mean, std, n): n, mean and population std are exact, as
    are the first and last edge; the inner edges are estimated quantiles. Channels without a
    value in the period have no row. A day may have several summaries.
    """
    present = summaries.select("day").distinct()
    dealt = summaries.where("n > 0").withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    parts = dealt.join(present, "day", "left_semi").groupBy("day", "feature").agg(
        F.collect_list(F.struct("n", "mean", "squares")).alias("parts"), F.sum("n").alias("n"),
        F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )

    def total(value) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda so_far, part: so_far + value(part))

    # a period of equal values has exactly that mean
    equal = F.col("least") == F.col("greatest")
    moments = parts.withColumn("mean", F.when(equal, F.col("least")).otherwise(total(lambda part: part["n"] * part["mean"]) / F.col("n")))
    squares = total(lambda part: part["squares"] + part["n"] * (part["mean"] - F.col("mean")) ** 2)
    inner = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, EDGE_PROBS[1:-1])))
    edges = F.when(equal, F.array(F.col("least"), F.col("least") + DEGENERATE_PAD)).otherwise(
        F.array_sort(F.array_distinct(F.concat(F.array("least"), inner, F.array("greatest")))))
    grid = F.kll_sketch_get_quantile_double("sketch", F.array(*(F.lit((i + 0.5) / STEPS) for i in range(STEPS))))
    found = moments.select("*", grid.alias("grid"), F.when(equal, F.lit(0.0)).otherwise(F.sqrt(squares / F.col("n"))).alias("std"), edges.alias("bin_edges"))
    below = F.transform("bin_edges", lambda edge, i: F.when(i == 0, 0.0).when(i == F.size("bin_edges") - 1, 1.0).otherwise(F.size(F.filter("grid", lambda value: value < edge)) / STEPS))
    shares = F.transform(F.slice("below", 2, F.size("below") - 1), lambda share, i: share - F.get("below", i))
    return found.withColumn("below", below).select("day", "feature", "bin_edges", shares.alias("bin_freq"), "mean", "std", "n")
