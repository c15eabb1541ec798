"""Many writers, one registry: every event gets a number of its own and none is lost."""

from __future__ import annotations

import os

from pumpwatch.plans import monitoring
from pumpwatch.sources.tables import read_table


def test_writers_at_the_same_time_get_different_versions(spark):
    requests = spark.range(40).selectExpr("id AS event_id", "concat('d', id) AS dataset_version", "CAST(NULL AS string) AS commit_hash")
    found = monitoring.register_all(requests).collect()
    assert sorted(r.event_id for r in found) == list(range(40))
    assert {r.model_version for r in found} == {f"v{i}" for i in range(1, 41)}
    assert all(r.dataset_version == f"d{r.event_id}" for r in found)
    assert [r.model_version for r in found if r.is_stable] == ["v1"] and [r.model_version for r in found if r.is_latest] == ["v40"]


def test_every_registration_on_record_is_made(spark, small_dir):
    events = read_table(spark, small_dir, "registry_events").where("action = 'register'")
    assert monitoring.register_versions(spark, small_dir).count() == events.count()
