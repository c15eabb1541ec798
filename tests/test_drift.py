"""Drift reference and report against a pandas/numpy brute force."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pumpwatch.operators.daily_summary import daily_summaries, rolling_references
from pumpwatch.plans import monitoring
from pumpwatch.plans.common import clean_readings_base
from pumpwatch.schemas import CHANNELS

CH = ["vibration_mm_s", "temperature_c", "pressure_psi", "flow_rate_m3_h"]
KEYS = {"vibration_mm_s": "Vibration_mm_s", "temperature_c": "Temperature_C", "pressure_psi": "Pressure_psi", "flow_rate_m3_h": "Flow_Rate_m3_h"}
REF_END = pd.Timestamp("2026-05-31", tz="UTC")


def _reference_rows(folder):
    raw = pd.read_parquet(os.path.join(folder, "pump_readings.parquet"))
    clean = raw[raw.asset_id.notna() & raw.reading_ts.notna()].drop_duplicates("reading_id")
    return clean[clean.reading_ts < REF_END]


def _edges(v):
    e = sorted(set(np.quantile(v, [0, 0.2, 0.4, 0.6, 0.8, 1.0]).tolist()))
    return e if len(e) >= 2 else [v.min(), v.max() + 1e-9]


def _shares(v, e):
    idx = np.searchsorted(e, v, side="right") - 1
    idx = np.minimum(idx, len(e) - 2)
    return np.bincount(idx, minlength=len(e) - 1) / len(v)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reference_matches_numpy(spark, request, which):
    folder = request.getfixturevalue(which)
    ref = _reference_rows(folder)
    got = {r["feature"]: r for r in monitoring.build_drift_reference(spark, folder).collect()}
    for c in CH:
        v = ref[c].dropna().to_numpy()
        e = _edges(v)
        r = got[c]
        assert np.allclose(r["bin_edges"], e, atol=1e-9)
        assert np.allclose(r["bin_freq"], _shares(v, e), atol=1e-12)
        assert abs(r["mean"] - v.mean()) < 1e-9 and abs(r["std"] - v.std()) < 1e-9 and r["n"] == len(v)
    mm = ref.machine_model.dropna().value_counts(normalize=True).sort_index()
    assert got["machine_model"]["categories"] == list(mm.index)
    assert np.allclose(got["machine_model"]["frequencies"], mm.values)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_numpy(spark, request, which):
    folder = request.getfixturevalue(which)
    ref = _reference_rows(folder)
    audit = pd.read_parquet(os.path.join(folder, "prediction_audit.parquet"))
    ts = pd.to_datetime(audit.logged_at.where(audit.logged_at != "NaT"), format="ISO8601", utc=True, errors="coerce")
    live = audit[ts >= REF_END]
    inputs = [json.loads(s) for s in live.input_features]
    got = {r["feature"]: r for r in monitoring.drift_report(spark, folder).collect()}
    for c in CH:
        lv = np.array([x.get(KEYS[c]) for x in inputs], dtype=float)
        lv = lv[~np.isnan(lv)]
        if len(lv) < 50:
            assert c not in got
            continue
        rv = ref[c].dropna().to_numpy()
        e = _edges(rv)
        r_share = np.maximum(_shares(rv, e), 1e-6)
        l_share = np.maximum(_shares(np.clip(lv, e[0], e[-1]), e), 1e-6)
        psi = float(np.sum((l_share - r_share) * np.log(l_share / r_share)))
        grid = np.union1d(rv, lv)
        ks = float(np.max(np.abs(np.searchsorted(np.sort(rv), grid, side="right") / len(rv)
                                 - np.searchsorted(np.sort(lv), grid, side="right") / len(lv))))
        assert abs(got[c]["psi"] - round(psi, 4)) < 1e-9, c
        assert abs(got[c]["ks_statistic"] - ks) < 1e-9, c
        assert got[c]["n_live_samples"] == len(lv)
    statuses = {r["drift_status"] for r in got.values()}
    order = ["none", "moderate", "significant"]
    assert {r["overall_status"] for r in got.values()} == {max(statuses, key=order.index)}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_rolling_references_equal_the_readings_of_their_days(spark, request, tables):
    folder = request.getfixturevalue(tables)
    readings = clean_readings_base(spark, folder).select("reading_ts", *CHANNELS).toPandas()
    day = readings.reading_ts.dt.floor("D")
    got = {(pd.Timestamp(r.day), r.feature): r for r in monitoring.rolling_drift_reference(spark, folder).collect()}
    expected = 0
    for last in day.unique():
        period = readings[(day <= last) & (day > last - pd.Timedelta(days=30))]
        for c in CHANNELS:
            values = np.sort(period[c].dropna().to_numpy())
            if not len(values):
                continue
            expected += 1
            r = got[last, c]
            n, edges = len(values), np.array(r.bin_edges)
            assert r.n == n and np.isclose(r["mean"], values.mean()) and np.isclose(r["std"], values.std(), atol=1e-9)
            assert (np.diff(edges) > 0).all() and edges[0] == values[0] and edges[-1] == max(values[-1], values[0] + 1e-9)
            for edge in edges[1:-1]:
                # an edge may lie anywhere among equal values
                low, high = np.searchsorted(values, edge, "left"), np.searchsorted(values, edge, "right")
                assert any(low - 0.01 * n - 1 <= p * (n - 1) <= high + 0.01 * n + 1 for p in (0.2, 0.4, 0.6, 0.8))
            share = np.histogram(values, edges)[0] / n
            assert np.abs(share - r.bin_freq).max() < 0.02 and abs(sum(r.bin_freq) - 1) < 1e-9
    assert len(got) == expected


def test_late_readings_need_only_another_summary(spark):
    rows = [(f"2026-03-0{1 + i % 3} 12:00:00", float(i)) for i in range(90)]
    readings = spark.createDataFrame(rows, "t string, v double").select(F.to_timestamp("t").alias("reading_ts"), "v")
    late = F.col("v") % 10 == 0
    whole = daily_summaries(readings, ["v"])
    split = daily_summaries(readings.where(~late), ["v"]).unionByName(daily_summaries(readings.where(late), ["v"]))
    columns = ["day", "n", "bin_edges", F.round("mean", 9), F.round("std", 9)]
    one, two = (sorted(rolling_references(s, 2).select(*columns).collect()) for s in (whole, split))
    assert one == two and [r.n for r in one] == [30, 60, 60]
