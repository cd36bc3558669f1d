"""Check batch versions against the domains of the batch record.

Each version gets a sorted list of distinct issue codes:

* `null:C` when column C is null (any of the 18 record columns);
* `nan:C` when a double column holds NaN;
* `range:C` when a number lies outside its domain (bounds inclusive);
* `value:C` when a coded column holds anything but its exact codes (case and
  surrounding spaces matter).

A version is valid when it has no issue. Everything is a column expression
over one row, so the check runs map-side inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.schema import BATCH_COLUMNS, DOUBLE_COLUMNS

# Inclusive domains of the measured columns.
RANGES: dict[str, tuple[float, float]] = {
    "thickness_mm": (2.0, 12.0),
    "cooling_time_sec": (30.0, 120.0),
    "pressure_bar": (1.0, 5.0),
    "line_speed_mps": (1.0, 10.0),
    "raw_material_quality": (0.7, 1.0),
    "energy_consumption_kwh": (500.0, 1500.0),
    "defect_rate": (0.0, 0.1),
    "packing_delay_min": (0.0, 60.0),
}

# Columns that must be above zero.
POSITIVE: list[str] = ["furnace_temperature_c", "produced_units"]

# The codes each coded column may hold.
CODES: dict[str, list] = {
    "glass_type": ["Tempered", "Laminated", "Float"],
    "operator_shift": ["Day", "Night"],
    "shipment_status": ["On-Time", "Delayed"],
    "defect_flag": [0, 1],
}


def _checks() -> list[tuple[str, Column]]:
    """(code, condition) of every check, sorted by code."""
    checks: list[tuple[str, Column]] = []
    for c in BATCH_COLUMNS:
        checks.append((f"null:{c}", F.col(c).isNull()))
    for c in DOUBLE_COLUMNS:
        checks.append((f"nan:{c}", F.isnan(F.col(c))))
    # NaN is reported as nan:C only; Spark orders NaN above every number.
    for c, (low, high) in RANGES.items():
        x = F.col(c)
        checks.append((f"range:{c}", ~F.isnan(x) & ((x < F.lit(low)) | (x > F.lit(high)))))
    for c in POSITIVE:
        x = F.col(c)
        bad = x <= F.lit(0)
        if c in DOUBLE_COLUMNS:
            bad = ~F.isnan(x) & bad
        checks.append((f"range:{c}", bad))
    for c, codes in CODES.items():
        checks.append((f"value:{c}", ~F.col(c).isin(*codes)))
    return sorted(checks, key=lambda check: check[0])


def issues(df: DataFrame) -> Column:
    """Sorted, distinct issue codes of each row. Every check has its own
    code and the checks are laid out in code order, so dropping the nulls
    leaves the codes sorted and distinct without sorting each row."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in _checks()]))


def with_issues(df: DataFrame) -> DataFrame:
    """`df` plus `issues` (array of codes) and `is_valid`."""
    return (df.withColumn("issues", issues(df))
            .withColumn("is_valid", F.size(F.col("issues")) == F.lit(0)))


def distinct_versions(batches: DataFrame) -> DataFrame:
    """One row per (batch_id, recorded_at): rows equal in both are copies."""
    return batches.dropDuplicates(["batch_id", "recorded_at"])


def validate_batches(batches: DataFrame) -> DataFrame:
    """Every distinct version with its issues: batch_id, recorded_at, is_valid, issues."""
    checked = with_issues(distinct_versions(batches))
    return checked.select("batch_id", "recorded_at", "is_valid", "issues")
