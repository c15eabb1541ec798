"""Streaming jobs equal their batch counterparts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pumpwatch.sources.tables import read_table
from pumpwatch.streaming import  sinks


def test_sink_without_rows_reads_as_an_empty_table(spark):
    out = tempfile.mkdtemp(prefix="stream-out-")
    sinks.write_batch(spark.createDataFrame([], "id long, name string"), f"{out}/sink", 0)
    got = sinks.read_sink(spark, f"{out}/sink")
    assert got.count() == 0 and got.columns == ["id", "name", "batch_id"]
