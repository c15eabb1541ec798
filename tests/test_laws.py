"""Jobs whose output is open in part, checked by their laws."""

from __future__ import annotations

import json
import math
import os

import pandas as pd

from pumpwatch.plans import telemetry


def test_audit_json_parses_back_to_the_row(spark, odd_dir):
    got = telemetry.audit_json(spark, odd_dir).toPandas().set_index("reading_id")
    raw = pd.read_parquet(os.path.join(odd_dir, "pump_readings.parquet"))
    raw = raw[raw.asset_id.notna() & raw.reading_ts.notna()].drop_duplicates("reading_id").set_index("reading_id")
    assert set(got.index) == set(raw.index)
    keys = {"Vibration_mm_s": "vibration_mm_s", "Temperature_C": "temperature_c", "Pressure_psi": "pressure_psi",
            "Flow_Rate_m3_h": "flow_rate_m3_h", "Machine_Model": "machine_model", "Location": "location"}
    for rid, text in got.input_features.items():
        obj = json.loads(text)
        assert list(obj) == list(keys)
        for k, col in keys.items():
            want = raw.at[rid, col]
            have = obj[k]
            if isinstance(want, float) and math.isnan(want):
                assert have is None or (isinstance(have, float) and math.isnan(have))
            elif want is None or (not isinstance(want, str) and pd.isna(want)):
                assert have is None
            else:
                assert have == want


def test_seeded_sample_is_reproducible_and_sized(spark, small_dir):
    a = telemetry.seeded_sample(spark, small_dir, n=300, seed=7).toPandas()
    b = telemetry.seeded_sample(spark, small_dir, n=300, seed=7).repartition(5).toPandas()
    c = telemetry.seeded_sample(spark, small_dir, n=300, seed=8).toPandas()
    assert len(a) == 300 and a.reading_id.is_unique
    assert set(a.reading_id) == set(b.reading_id)
    assert set(a.reading_id) != set(c.reading_id)
    big = telemetry.seeded_sample(spark, small_dir, n=10**7, seed=7)
    raw = pd.read_parquet(os.path.join(small_dir, "pump_readings.parquet"))
    pop = raw[raw.asset_id.notna() & raw.reading_ts.notna() & (raw.reading_ts < pd.Timestamp("2026-05-31", tz="UTC"))]
    assert big.count() == pop.reading_id.nunique()
