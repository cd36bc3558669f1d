"""Dashboard analyses: hand-checked edge tables and the reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from batchlens.operators import reports
from batchlens.operators.versions import current_batches, latest_versions
from batchlens.plans import dashboard
from batchlens.schema import BATCH_VERSION_COLUMNS
from helpers import batch_rows, duck, multiset


def test_latest_version_wins_and_copies_count_once(spark):
    t0 = dt.datetime(2024, 3, 1, 8)
    feed = batch_rows(spark, [
        {"batch_id": 1, "recorded_at": t0, "defect_flag": 0, "machine_id": "M1"},
        {"batch_id": 1, "recorded_at": t0 + dt.timedelta(days=2), "defect_flag": 1, "machine_id": "M2"},
        # an older version arriving after the newer one
        {"batch_id": 1, "recorded_at": t0 + dt.timedelta(days=1), "defect_flag": 0, "machine_id": "M3"},
        {"batch_id": 2, "recorded_at": t0, "defect_flag": 1},
        {"batch_id": 2, "recorded_at": t0, "defect_flag": 1},
    ])
    cur = current_batches(feed).collect()
    assert sorted((r.batch_id, r.machine_id, r.defect_flag) for r in cur) == [(1, "M2", 1), (2, "M1", 1)]


def test_latest_versions_is_idempotent_and_partition_free(spark, odd):
    feed = spark.read.parquet(f"{odd}/batches.parquet")
    once = current_batches(feed)
    twice = current_batches(once)
    shuffled = current_batches(feed.repartition(13, F.rand(7)))
    a = multiset(once.collect())
    assert a == multiset(twice.collect())
    assert a == multiset(shuffled.collect())


def test_latest_versions_keeps_nan(spark):
    feed = batch_rows(spark, [{"batch_id": 5, "furnace_temperature_c": float("nan")}])
    (row,) = latest_versions(feed).collect()
    assert math.isnan(row.furnace_temperature_c)


def test_tie_goes_to_lower_machine_id(spark):
    feed = batch_rows(spark, [
        {"batch_id": 1, "machine_id": "M3", "defect_flag": 1},
        {"batch_id": 2, "machine_id": "M2", "defect_flag": 1},
        {"batch_id": 3, "machine_id": "M1", "defect_flag": 0},
    ])
    top = reports.top_defect_machine(current_batches(feed)).collect()
    assert [(r.machine_id, r.total_defects) for r in top] == [("M2", 1)]
    top2 = reports.top_defect_machine(current_batches(feed), k=2).collect()
    assert [r.machine_id for r in top2] == ["M2", "M3"]


def test_null_machine_is_its_own_group_and_sorts_last_on_ties(spark):
    feed = batch_rows(spark, [
        {"batch_id": 1, "machine_id": None, "defect_flag": 1},
        {"batch_id": 2, "machine_id": "M9", "defect_flag": 1},
        {"batch_id": 3, "machine_id": "m9 ", "defect_flag": None},
    ])
    rows = reports.total_defects_by_machine(current_batches(feed)).collect()
    assert [(r.machine_id, r.total_defects) for r in rows] == [("M9", 1), (None, 1), ("m9 ", 0)]


def test_empty_table(spark):
    feed = batch_rows(spark, [{"batch_id": 1}]).limit(0)
    cur = current_batches(feed)
    assert reports.total_defects_by_machine(cur).count() == 0
    assert reports.avg_output_by_machine(cur).count() == 0
    assert [tuple(r) for r in reports.defective_avg_temp(cur).collect()] == [(None,)]
    assert [tuple(r) for r in reports.defective_conditions(cur).collect()] == [(None,) * 4]
    assert [tuple(r) for r in reports.production_kpis(cur).collect()] == [(0, 0, None)]
    assert reports.top_defect_machine(cur).count() == 0


def test_no_defective_rows(spark):
    feed = batch_rows(spark, [{"batch_id": i, "machine_id": f"M{i % 3 + 1}"} for i in range(1, 7)])
    cur = current_batches(feed)
    rows = reports.total_defects_by_machine(cur).collect()
    assert sorted((r.machine_id, r.total_defects) for r in rows) == [("M1", 0), ("M2", 0), ("M3", 0)]
    assert reports.defective_batches_sample(cur).count() == 0
    assert reports.defective_avg_temp(cur).collect()[0].avg_temp is None


def test_sample_takes_ten_lowest_ids_whatever_the_order(spark):
    ids = [37, 5, 81, 12, 64, 3, 99, 45, 28, 70, 16, 53, 8]
    feed = batch_rows(spark, [{"batch_id": i, "defect_flag": 1, "pressure_bar": 2.675} for i in ids])
    rows = reports.defective_batches_sample(current_batches(feed.repartition(5))).collect()
    assert [r.batch_id for r in rows] == sorted(ids)[:10]
    # rounds half up on the decimal form
    assert rows[0].pressure_bar == 2.68


def test_shift_rate_is_share_of_flagged_not_stored_rate(spark):
    feed = batch_rows(spark, [
        {"batch_id": 1, "operator_shift": "Night", "defect_flag": 1, "defect_rate": 0.05},
        {"batch_id": 2, "operator_shift": "Night", "defect_flag": 0},
        {"batch_id": 3, "operator_shift": "night", "defect_flag": None},
    ])
    rows = {r.operator_shift: r.defect_rate for r in reports.defect_rate_by_shift(current_batches(feed)).collect()}
    assert rows == {"Night": 0.5, "night": None}


def test_nan_and_null_are_skipped_fault_code_kept(spark):
    feed = batch_rows(spark, [
        {"batch_id": 1, "defect_flag": 1, "furnace_temperature_c": float("nan")},
        {"batch_id": 2, "defect_flag": 1, "furnace_temperature_c": None},
        {"batch_id": 3, "defect_flag": 1, "furnace_temperature_c": 1500.0},
        {"batch_id": 4, "defect_flag": 1, "furnace_temperature_c": -999.0},
    ])
    assert reports.defective_avg_temp(current_batches(feed)).collect()[0].avg_temp == 250.5


def test_round_float_columns_is_idempotent_and_keeps_nan(spark, odd):
    df = spark.read.parquet(f"{odd}/batches.parquet")
    once = reports.round_float_columns(df)
    assert once.columns == df.columns
    assert multiset(once.collect()) == multiset(reports.round_float_columns(once).collect())
    tiny = batch_rows(spark, [{"batch_id": 1, "thickness_mm": float("nan"), "pressure_bar": 1.23456}])
    (row,) = reports.round_float_columns(tiny).collect()
    assert math.isnan(row.thickness_mm) and row.pressure_bar == 1.2346


def test_preview_takes_lowest_current_ids(spark, odd):
    rows = dashboard.preview(spark, odd).collect()
    assert [r.batch_id for r in rows] == list(range(1, 21))
    assert rows[0].__fields__ == BATCH_VERSION_COLUMNS


@pytest.mark.parametrize("name", [
    "AVG_OUTPUT_BY_MACHINE", "TOTAL_DEFECTS_BY_MACHINE", "DEFECT_RATE_BY_SHIFT", "UNITS_BY_PLANT",
    "DEFECTIVE_AVG_TEMP", "DEFECTIVE_CONDITIONS", "PRODUCTION_KPIS", "TOP_DEFECT_MACHINE",
    "PREVIEW", "DEFECTIVE_BATCHES_SAMPLE", "ROUND_FLOAT_COLUMNS", "LATE_ARRIVALS_BY_PLANT",
    "DEFECT_RATE_BY_PLANT_AND_SHIFT",
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    job = getattr(dashboard, name.lower())
    got = job(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(getattr(dashboard, f"{name}_SQL")).fetchall()
    assert got.columns == [d[0] for d in con.description]
    assert multiset(got.collect()) == multiset(want)


def test_ordered_results_follow_stated_order(spark, sf001):
    rows = dashboard.avg_output_by_machine(spark, sf001).collect()
    keys = [(-r.avg_output if r.avg_output is not None else math.inf,
             (r.machine_id is None, r.machine_id or "")) for r in rows]
    assert keys == sorted(keys)


def test_dashboard_reports_equal_single_queries(spark, sf001):
    long = dashboard.dashboard_reports(spark, sf001)
    cells = {(r.report, r.row_no, r.column_name): (r.num_value, r.text_value) for r in long.collect()}
    for name in dashboard.DASHBOARD_REPORTS:
        result = getattr(dashboard, name)(spark, sf001).collect()
        for i, row in enumerate(result, start=1):
            for col, value in row.asDict().items():
                num, text = cells[(name, i, col)]
                if isinstance(value, str):
                    assert (num, text) == (None, value)
                elif value is None:
                    assert (num, text) == (None, None)
                else:
                    assert text is None and num == pytest.approx(float(value))
    assert spark.catalog.tableExists("dashboard_production_kpis")


def test_late_arrivals_hand_case(spark):
    d0 = dt.date(2024, 3, 1)
    t = dt.datetime(2024, 3, 1, 20)
    feed = batch_rows(spark, [
        {"batch_id": 1, "production_date": d0, "recorded_at": t, "plant_id": "Plant_A"},
        {"batch_id": 1, "production_date": d0, "recorded_at": t, "plant_id": "Plant_A"},
        {"batch_id": 2, "production_date": d0, "recorded_at": t + dt.timedelta(days=1), "plant_id": "Plant_A"},
        {"batch_id": 3, "production_date": d0, "recorded_at": t + dt.timedelta(days=5), "plant_id": "Plant_A"},
        {"batch_id": 4, "production_date": d0, "recorded_at": t, "plant_id": None},
    ])
    rows = [tuple(r) for r in reports.late_arrivals_by_plant(feed).collect()]
    assert rows == [("Plant_A", 3, 1, 0.3333, 5), (None, 1, 0, 0.0, 0)]
