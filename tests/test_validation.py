"""Domain checks of batch versions."""

from __future__ import annotations

from batchlens.operators.validation import validate_batches
from batchlens.plans import loading
from helpers import batch_rows, duck, multiset


def test_codes(spark):
    feed = batch_rows(spark, [
        {"batch_id": 1},
        {"batch_id": 2, "thickness_mm": 12.5, "pressure_bar": float("nan"), "plant_id": None},
        {"batch_id": 3, "furnace_temperature_c": -999.0, "produced_units": 0, "operator_shift": "night"},
        {"batch_id": 4, "glass_type": "Float ", "defect_flag": 2, "defect_rate": 0.1, "packing_delay_min": -1.0},
        {"batch_id": 5, "raw_material_quality": 1.0, "cooling_time_sec": 30.0, "shipment_status": None,
         "packing_delay_min": None},
    ])
    got = {r.batch_id: (r.is_valid, r.issues) for r in validate_batches(feed).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["nan:pressure_bar", "null:plant_id", "range:thickness_mm"])
    assert got[3] == (False, ["range:furnace_temperature_c", "range:produced_units", "value:operator_shift"])
    assert got[4] == (False, ["range:packing_delay_min", "value:defect_flag", "value:glass_type"])
    assert got[5] == (False, ["null:packing_delay_min", "null:shipment_status"])


def test_matches_reference_sql_and_writes_tables(spark, odd):
    got = loading.validate_batches(spark, odd)
    want = duck(odd).execute(loading.VALIDATE_BATCHES_SQL).fetchall()
    assert multiset(got.collect()) == multiset(want)


def test_all_valid_feed_gives_empty_quarantine(spark, scratch):
    import uuid
    feed = batch_rows(spark, [{"batch_id": 1}, {"batch_id": 2}])
    prefix = f"v_{uuid.uuid4().hex[:8]}"
    out = loading.write_validation(feed, f"{scratch}/{prefix}", prefix).collect()
    assert sorted((r.batch_id, r.is_valid) for r in out) == [(1, True), (2, True)]
    assert spark.table(f"{prefix}_clean").count() == 2
    assert spark.table(f"{prefix}_quarantine").count() == 0
