"""Live values kept by a stream, and the significance of their drift."""

from __future__ import annotations

import os
import tempfile
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpwatch.operators import audit
from pumpwatch.operators.ks_test import ks_pvalue
from pumpwatch.schemas import CHANNEL_DISPLAY
from pumpwatch.sources.tables import read_table
from pumpwatch.streaming import live_values


@pytest.mark.parametrize("n, m", [(1, 1), (3, 4), (5, 5), (6, 3), (2, 8)])
def test_pvalue_equals_counting_all_interleavings(n, m):
    found = []
    for places in combinations(range(n + m), n):
        first = np.cumsum(np.isin(np.arange(n + m), places))
        second = np.arange(1, n + m + 1) - first
        found.append(np.abs(first * m - second * n).max() / (n * m))
    for statistic in sorted({0.0, *found}):
        assert ks_pvalue(n, m, statistic) == pytest.approx(np.mean(np.array(found) >= statistic - 1e-12))


def test_pvalue_of_large_samples_meets_the_limit_law():
    gap = 0.05
    root = gap * np.sqrt(1000 * 900 / 1900)
    limit = 2 * sum((-1) ** (k - 1) * np.exp(-2 * (k * root) ** 2) for k in range(1, 50))
    assert ks_pvalue(1000, 900, gap) == pytest.approx(limit, rel=0.06)


def test_stream_keeps_the_latest_values_across_a_restart(spark, small_dir):
    log = read_table(spark, small_dir, "prediction_audit")
    source, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="live-")
    # the log arrives in any order, and the stream stops twice
    rows = log.toPandas().sample(frac=1, random_state=3)
    for i, part in enumerate(np.array_split(np.arange(len(rows)), 3)):
        path = os.path.join(source, f"prediction_audit_{i}.parquet")
        rows.iloc[part].to_parquet(path, index=False)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        live_values.run_live_values(spark, source, out, os.path.join(out, "_ck"), 1, size=40)
    live = live_values.live_values(spark, out)
    for version in [r[0] for r in log.select("model_version").distinct().collect()]:
        want = audit.live_buffer(log.where(F.col("model_version") == version), 40).collect()
        got = live.where((F.col("model_version") == version) & F.col("number").isNotNull()).collect()
        assert {(r.feature, r.audit_id, r.number) for r in got} == {(CHANNEL_DISPLAY[r.feature], r.audit_id, r.value) for r in want}
        assert len(got) == len(want)
