"""Monitoring jobs against their laws and a hand-worked control limit."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pytest
from helpers import  norm

from batchlens.operators.drift import greatest_share_gap

CURRENT = "SELECT * FROM batches QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY recorded_at DESC) = 1"


def test_share_gap_by_hand(spark):
    day = dt.date(2024, 1, 1)
    known = spark.createDataFrame([("f", float(v)) for v in (1, 2, 3, 4)] + [("same", 1.0), ("same", 2.0)], "feature string, value double")
    seen = spark.createDataFrame([("f", day, 3.0), ("f", day, 4.0), ("same", day, 1.0), ("same", day, 2.0), ("new", day, 1.0)],
                                 "feature string, month date, value double")
    assert {r.feature: r.drift for r in greatest_share_gap(known, seen).collect()} == {"f": 0.5, "same": 0.0, "new": None}
