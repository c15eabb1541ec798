"""Cleaning and window features against plain loops over each pump's positions, whole and in chunks."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean, median, stdev

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pumpwatch.operators.features import engineer_features
from pumpwatch.operators.sequence import sequence_rows
from pumpwatch.schemas import CHANNELS, INTERACTIONS, READINGS_SCHEMA
from pumpwatch.sources.tables import read_table


def value_at(known: dict[int, float], at: int) -> float | None:
    """The value on the straight line between the known positions around ``at``; flat beyond them."""
    left = max((i for i in known if i <= at), default=None)
    right = min((i for i in known if i >= at), default=None)
    if left is None or right is None:
        return known.get(right if left is None else left)
    return known[left] if left == right else known[left] + (known[right] - known[left]) * (at - left) / (right - left)


def expected_rows(readings: list[dict]) -> dict:
    """reading_id -> feature name -> value, worked out one reading at a time."""
    pumps = defaultdict(dict)
    for r in readings:
        if r["asset_id"] is not None and r["reading_ts"] is not None:
            pumps[r["asset_id"]].setdefault(r["reading_id"], r)
    histories = [sorted(p.values(), key=lambda r: (r["reading_ts"], r["reading_id"])) for p in pumps.values()]
    series = {}
    for c in CHANNELS:
        for number, history in enumerate(histories):
            known = {i: r[c] for i, r in enumerate(history) if r[c] is not None and not math.isnan(r[c])}
            series[number, c] = [value_at(known, i) for i in range(len(history))]
        fleet = median(v for number in range(len(histories)) for v in series[number, c] if v is not None)
        for number in range(len(histories)):
            series[number, c] = [fleet if v is None else v for v in series[number, c]]
    models = sorted({r["machine_model"] for h in histories for r in h if r["machine_model"] is not None})
    rows = {}
    for number, history in enumerate(histories):
        for i, reading in enumerate(history):
            row = {"machine_model_code": models.index(reading["machine_model"]) if reading["machine_model"] is not None else None}
            for c in CHANNELS:
                v = series[number, c]
                row[c] = v[i]
                for n in (4, 12, 24):
                    last = v[max(0, i + 1 - n) : i + 1]
                    row[f"{c}_mean_{n}"], row[f"{c}_std_{n}"] = fmean(last), stdev(last) if len(last) > 1 else 0.0
                for k in (1, 2, 3):
                    row[f"{c}_lag_{k}"] = v[max(i - k, 0)] if len(v) > k else None
                row[f"{c}_rate"] = v[i] - v[i - 1] if i else 0.0
                row[f"{c}_pct"] = v[i] / v[i - 1] - 1 if i and v[i - 1] else 0.0
            row |= {name: row[a] * row[b] for name, (a, b) in INTERACTIONS.items()}
            rows[reading["reading_id"]] = row
    return rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("chunk_rows", [2_000_000, 40])
def test_features_match_plain_loops(spark, request, which, chunk_rows):
    folder = request.getfixturevalue(which)
    got = engineer_features(read_table(spark, folder, "pump_readings"), chunk_rows=chunk_rows).collect()
    expected = expected_rows(pq.read_table(os.path.join(folder, "pump_readings.parquet")).to_pylist())
    assert len(got) == len(expected) and {r["reading_id"] for r in got} == set(expected)
    for r in got:
        for name, value in expected[r["reading_id"]].items():
            assert (r[name] is None) == (value is None), name
            assert value is None or math.isclose(r[name], value, rel_tol=1e-6, abs_tol=1e-6), name


def test_burst_of_readings_is_split_by_rows(spark):
    start = datetime(2024, 1, 1)
    # made-up pump: one early reading, then 5000 within five seconds a year later
    times = [start, *(start + timedelta(days=365, milliseconds=i) for i in range(5000))]
    rows = spark.createDataFrame([(i, "hot", t, float(i)) for i, t in enumerate(times)], "reading_id long, asset_id string, reading_ts timestamp, v double")
    seq = sequence_rows(rows, ["v"], chunk_rows=100)
    sizes = [r["count"] for r in seq.groupBy("_chunk").count().collect()]
    assert sum(sizes) == 5001 and max(sizes) <= 200
    assert seq.filter(F.col("_pos") != F.col("reading_id") + 1).isEmpty()


def test_feature_pass_reuses_the_clean_partitioning(spark, small_dir):
    from pumpwatch.operators.features import clean_sequenced, engineer

    seq = clean_sequenced(read_table(spark, small_dir, "pump_readings"))
    plan = engineer(seq, ["x"])._jdf.queryExecution().executedPlan().toString()
    # all window features run in one Window operator on the materialised clean table,
    # which keeps the (pump, chunk) partitioning: no second shuffle of the readings
    assert plan.count("Window [") == 1
    assert "Exchange" not in plan


def test_ordinary_pumps_are_stored_once(spark, monkeypatch):
    from pumpwatch.operators import features

    def refused(_):
        raise AssertionError("the readings were stored before their features")

    monkeypatch.setattr(features, "materialize", refused)
    start = datetime(2024, 1, 1)
    # made-up pumps: b never reports a temperature
    rows = [
        dict.fromkeys(CHANNELS, 2.0) | {"reading_id": i, "asset_id": "ab"[i % 2], "reading_ts": start + timedelta(hours=i), "temperature_c": None if i % 2 else 5.0 + i}
        for i in range(8)
    ]
    readings = spark.createDataFrame(rows, READINGS_SCHEMA)
    found = {r["reading_id"]: r for r in features.engineer_features(readings).collect()}
    assert len(found) == 8
    assert (found[7]["temperature_c"], found[7]["temperature_c_mean_4"], found[7]["temperature_c_lag_3"], found[7]["temperature_c_std_4"]) == (8.0, 8.0, 8.0, 0.0)
