"""Ingest of JSON requests and uploaded cells on small made-up inputs."""

from __future__ import annotations

import datetime as dt

# Made-up request payloads for the test (not real telemetry).
GOOD = '{"readings":[{"machine_model":" M1 ","location":"S","vibration_mm_s":2.0},{"timestamp":"2026-01-01T05:00:00","asset_id":"P1","machine_model":"M1","location":"S","temperature_c":60}]}'
BLANK = '{"readings":[{"machine_model":"  ","location":"S","vibration_mm_s":2.0}]}'
EMPTY = '{"readings":[{"machine_model":"M","location":"S"}]}'
RANGE = '{"readings":[{"machine_model":"M","location":"S","vibration_mm_s":99}]}'
BROKEN = '{"readings":[{"machine_model":"M"'


def test_wire_names_empty_input_and_strict_codes(spark):
    import pytest

    from pumpwatch.operators.encode import encode_strict
    from pumpwatch.sources.tables import rename_wire_fields, require_rows

    df = spark.createDataFrame([("P1", "M1", 2.0)], "Asset_ID string, Machine_Model string, Vibration_mm_s double")
    assert rename_wire_fields(df).columns == ["asset_id", "machine_model", "vibration_mm_s"]
    with pytest.raises(ValueError):
        require_rows(df.limit(0))
    coded = encode_strict(rename_wire_fields(df), "machine_model", ["M0", "M1"], "code")
    assert coded.first()["code"] == 1
    with pytest.raises(ValueError):
        encode_strict(rename_wire_fields(df), "machine_model", ["M0"], "code")
