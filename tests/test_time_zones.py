"""Time parsing, dates and report times do not depend on the session time zone."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import types as T

from pumpwatch.plans import monitoring, quality, reports
from tests.compare import assert_same_frames, duck

CASES = {
    "ingest_uploads": (quality.ingest_uploads, quality.ACCEPTED_UPLOAD_READINGS_SQL),
    "ingest_requests": (quality.ingest_requests, quality.ACCEPTED_REQUEST_READINGS_SQL),
    "latency_p95": (monitoring.latency_p95, monitoring.DAILY_LATENCY_P95_SQL),
    "audit_filter": (monitoring.audit_filter, monitoring.AUDIT_EXPLORER_SQL),
    "format_ist": (reports.format_ist, reports.REPORT_TIME_SQL),
    "replacement_schedule": (reports.replacement_schedule, reports.REPLACEMENT_SCHEDULE_SQL),
    "prediction_drift": (monitoring.prediction_drift, monitoring.PREDICTION_MIX_DRIFT_SQL),
    "new_categories": (monitoring.new_categories, monitoring.NEW_CATEGORIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_results_in_another_session_zone(spark, small_dir, name):
    job, sql = CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = job(spark, small_dir)
        got = df.toPandas()
        for f in df.schema.fields:
            if isinstance(f.dataType, T.TimestampType):
                # collected timestamps are session-local wall clocks: bring them back to UTC
                got[f.name] = pd.to_datetime(got[f.name]).dt.tz_localize("Asia/Tokyo").dt.tz_convert("UTC")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_frames(list(df.columns), got, duck(small_dir, sql))
