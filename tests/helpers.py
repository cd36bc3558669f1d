"""Helpers to build small batch tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from batchlens.schema import BATCH_VERSION_COLUMNS, BATCH_VERSION_SCHEMA

# Column values of a made-up batch, used for rows the tests build.
BASE = {
    "production_date": dt.date(2024, 1, 1),
    "plant_id": "Plant_A",
    "machine_id": "M1",
    "glass_type": "Float",
    "thickness_mm": 5.0,
    "furnace_temperature_c": 1500.0,
    "cooling_time_sec": 60.0,
    "pressure_bar": 3.0,
    "line_speed_mps": 5.0,
    "raw_material_quality": 0.85,
    "operator_shift": "Day",
    "energy_consumption_kwh": 1000.0,
    "produced_units": 500,
    "defect_rate": 0.0,
    "defect_flag": 0,
    "packing_delay_min": 10.0,
    "shipment_status": "On-Time",
}


def batch_rows(spark, rows: list[dict]):
    """A batches table from partial rows; unspecified columns take BASE and
    recorded_at defaults to one hour after 2024-01-01 plus batch_id minutes."""
    full = []
    for r in rows:
        row = dict(BASE)
        row.update(r)
        row.setdefault("recorded_at", dt.datetime(2024, 1, 1, 1) + dt.timedelta(minutes=row["batch_id"]))
        full.append(tuple(row[c] for c in BATCH_VERSION_COLUMNS))
    return spark.createDataFrame(full, BATCH_VERSION_SCHEMA)


def norm(v, digits=9):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def multiset(rows, digits=9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def duck(data_dir: str):
    """DuckDB connection with the data folder's tables as views by name."""
    con = duckdb.connect()
    for t in ["batches", "batch_exports", "questions", "scoring_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
