"""Keyed draws, synthetic columns and stand-in labels."""

from __future__ import annotations

import datetime as dt

from batchlens.operators.synthesis import ColumnSpec, seeded_columns, synthetic_batches
from batchlens.schema import BATCH_COLUMNS
from helpers import multiset


def test_reproducible_and_partition_free(spark):
    keys = spark.range(1, 3001).withColumnRenamed("id", "batch_id")
    a = synthetic_batches(keys).collect()
    b = synthetic_batches(keys.repartition(11)).collect()
    assert multiset(a) == multiset(b)
    assert [c for c in a[0].__fields__] == BATCH_COLUMNS + ["risk_score"]


def test_ranges(spark):
    keys = spark.range(1, 5001).withColumnRenamed("id", "batch_id")
    rows = synthetic_batches(keys).collect()
    assert all(dt.date(2024, 1, 1) <= r.production_date <= dt.date(2024, 12, 31) for r in rows)
    assert {r.plant_id for r in rows} == {"Plant_A", "Plant_B"}
    assert {r.machine_id for r in rows} == {"M1", "M2", "M3", "M4"}
    assert all(2 <= r.thickness_mm <= 12 and 30 <= r.cooling_time_sec <= 120 for r in rows)
    assert all(200 <= r.produced_units <= 1000 for r in rows)
    assert all(0 <= r.risk_score <= 0.8 for r in rows)
    flagged = [r for r in rows if r.defect_flag == 1]
    assert all(0.01 <= r.defect_rate <= 0.1 for r in flagged)
    assert all(r.defect_rate == 0 for r in rows if r.defect_flag == 0)
    temps = [r.furnace_temperature_c for r in rows]
    mean = sum(temps) / len(temps)
    sd = (sum((t - mean) ** 2 for t in temps) / (len(temps) - 1)) ** 0.5
    assert abs(mean - 1500) < 3 and abs(sd - 50) < 3
    share = len(flagged) / len(rows)
    assert 0.17 < share < 0.25


def test_custom_spec_and_seed(spark):
    keys = spark.range(1, 101).withColumnRenamed("id", "k")
    spec = (ColumnSpec("x", "integer", {"low": -2, "high": 2}),
            ColumnSpec("c", "category", {"values": ["a", "b"]}))
    a = seeded_columns(keys, "k", spec, seed=1).collect()
    b = seeded_columns(keys, "k", spec, seed=2).collect()
    assert {r.x for r in a} == {-2, -1, 0, 1, 2}
    assert [tuple(r) for r in a] != [tuple(r) for r in b]
