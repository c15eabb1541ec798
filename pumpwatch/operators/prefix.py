"""Running sums over an ordered column within groups, split across many tasks.

A window ``sum(x) over (partition by g order by v)`` places each group in one
task. Here each group's value range is first cut into buckets at approximate
quantiles (a mergeable sketch aggregate); the totals of the buckets form a
small table whose running sum gives each bucket's offset, and the running sum
inside a bucket is a window partitioned by (group, bucket). A sketch depends on
the order in which its parts arrive, so the cuts are worked out once and stored:
offsets and rows always see the same buckets. Rows with equal
``order_col`` always fall in one bucket, so the result equals the plain window
with a RANGE frame (ties share the cumulative value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pumpwatch.session import shared_dir

BUCKETS = 256
# Groups of up to this many rows are one bucket, so the stored cuts stay a small table.
WHOLE_ROWS = 50_000


def _stored_cuts(df: DataFrame, group_cols: list[str], key: Column, buckets: int, whole_rows: int) -> DataFrame:
    """(group, _cuts) of every group with more than ``whole_rows`` rows, in the shared folder."""
    shared_dir(df.sparkSession)
    probs = [i / buckets for i in range(1, buckets)]
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.array_distinct(F.percentile_approx(key, F.array(*[F.lit(p) for p in probs]), 1000)).alias("_cuts")
    ).where(F.col("_rows") > whole_rows).drop("_rows").checkpoint()


def grouped_running_sum(
    df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str], buckets: int = BUCKETS, whole_rows: int = WHOLE_ROWS
) -> DataFrame:
    """Add ``cum_<c>`` (sum of ``c`` over rows of the group with ``order_col`` <= this row's)
    and ``tot_<c>`` (group total) for each column ``c`` in ``sum_cols``."""
    key = F.col(order_col).cast("double")
    cuts = _stored_cuts(df, group_cols, key, buckets, whole_rows)
    tagged = df.join(F.broadcast(cuts), group_cols, "left").withColumn(
        "_bucket", F.size(F.filter(F.coalesce(F.col("_cuts"), F.array().cast("array<double>")), lambda c: c < key))
    ).drop("_cuts")
    totals = tagged.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    wb = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{c}").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_bt_{c}").over(Window.partitionBy(*group_cols)).alias(f"tot_{c}") for c in sum_cols],
    )
    w_in = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    inner = tagged.select("*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in sum_cols])
    joined = inner.join(offsets, [*group_cols, "_bucket"])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[F.col(f"tot_{c}") for c in sum_cols],
    )
