"""What a pump's earlier or later rows say, without holding a pump in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600


def hour_number(ts: Column) -> Column:
    """Whole UTC hours since 1970."""
    return F.floor(F.unix_seconds(ts) / HOUR_SECONDS)


def hours_between(start: Column, end: Column) -> Column:
    """``end`` - ``start`` in hours, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (HOUR_SECONDS * 1e6)


def carried(rows: DataFrame, value: Column, out: str, ahead: bool = False, apart: int = 0, ts: str = "reading_ts") -> DataFrame:
    """``rows`` with ``out``: the greatest ``value`` at the same asset_id up to the row's time,
    or with ``ahead`` the least from the row's time on.

    Only rows at least ``apart`` microseconds away count, and NULL values never do. Windows
    run within one hour of a pump; from all other hours each hour takes a single value, so
    a pump with very many rows is spread over tasks.
    """
    sign, pick, merge = (-1, F.min, F.least) if ahead else (1, F.max, F.greatest)
    cut = rows.withColumns({"_hour": hour_number(F.col(ts)), "_value": value})
    other = Window.partitionBy("asset_id").orderBy(sign * F.col("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = cut.groupBy("asset_id", "_hour").agg(pick("_value").alias("_own")).select("asset_id", "_hour", pick("_own").over(other).alias("_other"))
    inside = Window.partitionBy("asset_id", "_hour").orderBy(sign * F.unix_micros(F.col(ts))).rangeBetween(Window.unboundedPreceding, -apart)
    return cut.join(hours, ["asset_id", "_hour"]).withColumn(out, merge(pick("_value").over(inside), "_other")).drop("_hour", "_value", "_other")
