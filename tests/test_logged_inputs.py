"""The profile of logged inputs against a plain one by Python's json module, which reads NaN."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pumpwatch.operators.logged_inputs import input_profile, with_variant
from pumpwatch.plans import monitoring
from pumpwatch.sources.tables import read_table

# Made-up inputs of versions with different features.
ROWS = [
    ("v1", '{"a": 1, "b": "x NaN: NaN, y", "c": NaN}'), ("v1", '{"c": 2.5, "a": 7}'), ("v1", '{"b": "", "a": "1", "d": [1, NaN]}'),
    ("v2", '{"a": true, "N": "N\\\\"NaN", "é": null, "nested": {"a": NaN}}'), ("v2", '{"N": "N\\\\"NaN", "big": 12345678901234567890123, "e": 1e3}'),
    ("v2", "[1, 2]"), ("v2", "not json"), ("v2", None), ("v3", "{}"), ("v1", '{"b": "X NaN: NaN, y", "c": -0.5}'),
]


def plain_profile(rows):
    n_rows, values = defaultdict(int), defaultdict(list)
    for version, text in rows:
        n_rows[version] += 1
        try:
            found = json.loads(text or "")
        except ValueError:
            continue
        for name, value in found.items() if isinstance(found, dict) else ():
            values[version, name].append(value)
    out = {}
    for (version, name), own in values.items():
        numbers = [float(v) for v in own if isinstance(v, int | float) and not isinstance(v, bool) and not math.isnan(v)]
        texts = [v for v in own if isinstance(v, str)]
        missing = sum(v is None or (isinstance(v, float) and math.isnan(v)) for v in own)
        mean = sum(numbers) / len(numbers) if numbers else None
        out[version, name] = (n_rows[version], len(own), missing, len(numbers), mean, min(numbers, default=None), max(numbers, default=None), len(texts), len(set(texts)))
    return out


def same(found, expected):
    assert {tuple(r[:2]) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        assert tuple(r[2:]) == pytest.approx(expected[r.model_version, r.feature])


def test_profile_of_made_up_inputs(spark):
    logged = with_variant(spark.createDataFrame(ROWS, "model_version string, input_features string"))
    same(input_profile(logged).collect(), plain_profile(ROWS))
    assert logged.where(F.try_variant_get("inputs", "$.c", "double") < 0).count() == 1
    assert input_profile(logged.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_profile_of_the_log(spark, request, tables):
    folder = request.getfixturevalue(tables)
    log = read_table(spark, folder, "prediction_audit").select("model_version", "input_features").collect()
    same(monitoring.logged_input_profile(spark, folder).collect(), plain_profile(map(tuple, log)))
