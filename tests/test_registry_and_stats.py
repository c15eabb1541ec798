"""Registry fold, exact quantiles and split laws."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pumpwatch.operators.prefix import grouped_running_sum
from pumpwatch.operators.quantiles import grouped_quantiles
from pumpwatch.operators.registry import registry_state
from pumpwatch.plans import outcomes
from pumpwatch.schemas import REGISTRY_EVENTS_SCHEMA


def _events(spark, actions):
    t = dt.datetime(2026, 1, 1)
    rows = [(i + 1, t + dt.timedelta(hours=i), a, v, None, None, "{}") for i, (a, v) in enumerate(actions)]
    return spark.createDataFrame(rows, REGISTRY_EVENTS_SCHEMA)


def test_first_registered_is_stable_second_is_latest(spark):
    got = {r["model_version"]: (r["is_stable"], r["is_latest"], r["times_promoted"])
           for r in registry_state(_events(spark, [("register", "v1"), ("register", "v2")])).collect()}
    assert got == {"v1": (True, False, 1), "v2": (False, True, 0)}


def test_promote_rollback_and_invalid_promotion(spark):
    ev = _events(spark, [("register", "v1"), ("register", "v2"), ("promote", "v2"), ("promote", "v9"),
                         ("rollback", None), ("rollback", None)])
    got = {r["model_version"]: r["is_stable"] for r in registry_state(ev).collect()}
    assert got == {"v1": True, "v2": False}


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(7)
    # ties, a skewed group and a group of one
    vals = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 5000) // 2, rng.normal(size=5000).round(2))] + [(9, 4.5), (9, None)]
    df = spark.createDataFrame(vals, "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == {0, 1, 9}
    for g, row in got.items():
        arr = np.array([v for gg, v in vals if gg == g and v is not None])
        assert row["n"] == len(arr) and np.allclose(row["quantiles"], np.quantile(arr, probs), atol=1e-12)


def test_quantile_plan_never_gathers_all_rows_in_one_task(spark):
    df = spark.range(1000).selectExpr("id % 3 AS g", "CAST(id AS double) AS v")
    plan = grouped_quantiles(df, ["g"], "v", [0.5])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_exclusive_percentile_hand_values(spark):
    from pumpwatch.functions.columns import exclusive_percentile

    df = spark.createDataFrame([([float(x) for x in range(1, 21)],)], "xs array<double>")
    got = df.select(exclusive_percentile(F.col("xs"), 0.95)).first()[0]
    # statistics.quantiles(range(1, 21), n=20)[18] == 19.95
    assert abs(got - 19.95) < 1e-12


def test_auc_equals_pairwise_brute_force(spark):
    from pumpwatch.operators.metrics import one_vs_rest_auc

    rng = np.random.default_rng(3)
    truth = rng.choice(["A", "B"], 400)
    score = np.round(rng.normal(size=400) + (truth == "A"), 1)  # rounding makes ties
    df = spark.createDataFrame([(str(t), float(s)) for t, s in zip(truth, score)], "t string, s double")
    got = {r["class"]: r["auc"] for r in one_vs_rest_auc(df, "t", {"A": "s"}).collect()}
    pos, neg = score[truth == "A"], score[truth != "A"]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(got["A"] - brute) < 1e-12 and abs(got["macro"] - brute) < 1e-12


def test_chi_square_tail_matches_closed_forms():
    import math

    from pumpwatch.operators.profile import chi2_sf

    for x in [0.01, 0.5, 1.0, 3.7, 10.0, 25.0, 80.0]:
        assert abs(chi2_sf(x, 1) - math.erfc(math.sqrt(x / 2))) < 1e-12
        assert abs(chi2_sf(x, 2) - math.exp(-x / 2)) < 1e-12
        assert abs(chi2_sf(x, 4) - math.exp(-x / 2) * (1 + x / 2)) < 1e-12
        assert abs(chi2_sf(x, 6) - math.exp(-x / 2) * (1 + x / 2 + x * x / 8)) < 1e-12
    assert chi2_sf(0.0, 3) == 1.0


def test_running_sums_of_rows_that_arrive_in_another_order_each_time(spark):
    def mixed(batches):
        rows = pa.Table.from_batches(batches)
        yield from rows.take(pa.array(np.random.default_rng().permutation(rows.num_rows))).to_batches()

    rows = spark.range(0, 200_000, 1, 1).selectExpr("'a' AS g", "double(id) AS v", "1L AS c").mapInArrow(mixed, "g string, v double, c long")
    # every part of the plan reads the rows anew
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = grouped_running_sum(rows, ["g"], "v", ["c"])
        assert found.where("cum_c = v + 1 AND tot_c = 200000").count() == 200_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_failures_are_found_in_one_go_over_the_readings(spark, small_dir):
    found = outcomes.failure_lead_times(spark, small_dir)
    assert any("prediction_audit" in path for path in found.inputFiles())
    assert not any("pump_readings" in path for path in found.inputFiles())
