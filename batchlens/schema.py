"""The batch record: column names, types, feature order and form defaults.

One row of `batches` is one recorded version of a production batch. The 18
record columns come first, in the order the line systems export them, and the
store adds `recorded_at`, the time the version arrived.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of a batch record, in export order.
BATCH_COLUMNS: list[str] = [
    "batch_id",
    "production_date",
    "plant_id",
    "machine_id",
    "glass_type",
    "thickness_mm",
    "furnace_temperature_c",
    "cooling_time_sec",
    "pressure_bar",
    "line_speed_mps",
    "raw_material_quality",
    "operator_shift",
    "energy_consumption_kwh",
    "produced_units",
    "defect_rate",
    "defect_flag",
    "packing_delay_min",
    "shipment_status",
]

_TYPES: dict[str, T.DataType] = {
    "batch_id": T.LongType(),
    "production_date": T.DateType(),
    "plant_id": T.StringType(),
    "machine_id": T.StringType(),
    "glass_type": T.StringType(),
    "thickness_mm": T.DoubleType(),
    "furnace_temperature_c": T.DoubleType(),
    "cooling_time_sec": T.DoubleType(),
    "pressure_bar": T.DoubleType(),
    "line_speed_mps": T.DoubleType(),
    "raw_material_quality": T.DoubleType(),
    "operator_shift": T.StringType(),
    "energy_consumption_kwh": T.DoubleType(),
    "produced_units": T.LongType(),
    "defect_rate": T.DoubleType(),
    "defect_flag": T.LongType(),
    "packing_delay_min": T.DoubleType(),
    "shipment_status": T.StringType(),
}

BATCH_SCHEMA = T.StructType([T.StructField(c, _TYPES[c], True) for c in BATCH_COLUMNS])

RECORDED_AT = "recorded_at"
KEY = "batch_id"

# The stored record: the 18 columns plus the arrival time.
BATCH_VERSION_SCHEMA = T.StructType(
    list(BATCH_SCHEMA.fields) + [T.StructField(RECORDED_AT, T.TimestampNTZType(), True)]
)
BATCH_VERSION_COLUMNS: list[str] = BATCH_COLUMNS + [RECORDED_AT]

# Numeric columns of the record, profiled by the numeric summary.
NUMERIC_COLUMNS: list[str] = [
    c for c in BATCH_COLUMNS if isinstance(_TYPES[c], (T.LongType, T.DoubleType))
]
DOUBLE_COLUMNS: list[str] = [c for c in BATCH_COLUMNS if isinstance(_TYPES[c], T.DoubleType)]

# Model inputs in the fixed order the defect forests use, and the label.
FEATURES: list[str] = [
    "furnace_temperature_c",
    "pressure_bar",
    "raw_material_quality",
    "line_speed_mps",
    "cooling_time_sec",
]
LABEL = "defect_flag"

# Values the scoring form starts with; a missing input takes its default.
FORM_DEFAULTS: dict[str, float] = {
    "furnace_temperature_c": 1500.0,
    "pressure_bar": 3.0,
    "raw_material_quality": 0.85,
    "line_speed_mps": 5.0,
    "cooling_time_sec": 60.0,
}

# Raw material quality is the only bounded form input (inclusive bounds).
QUALITY_BOUNDS: tuple[float, float] = (0.0, 1.0)


def column_type(name: str) -> T.DataType:
    """Spark type of a batch record column."""
    if name == RECORDED_AT:
        return T.TimestampNTZType()
    return _TYPES[name]
