"""The dashboard's analyses over current batches.

Each function takes current batches (one row per batch, see
`operators.versions`) and returns a small result table. Group keys are
compared as stored: case and surrounding spaces matter and null is a group of
its own. All aggregates are partial/final hash aggregates, so only one row
per group and map task crosses the shuffle, however skewed the keys are.
Means round half up; NaN counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.numeric import nan_to_null, round_half_up

# Columns each analysis reads from current batches.
NEEDS: dict[str, list[str]] = {
    "avg_output_by_machine": ["machine_id", "produced_units"],
    "total_defects_by_machine": ["machine_id", "defect_flag"],
    "defect_rate_by_shift": ["operator_shift", "defect_flag"],
    "units_by_plant": ["plant_id", "produced_units"],
    "defective_avg_temp": ["defect_flag", "furnace_temperature_c"],
    "defective_conditions": [
        "defect_flag", "furnace_temperature_c", "pressure_bar",
        "raw_material_quality", "line_speed_mps",
    ],
    "production_kpis": ["defect_flag", "produced_units"],
    "top_defect_machine": ["machine_id", "defect_flag"],
    "defective_batches_sample": [
        "machine_id", "plant_id", "furnace_temperature_c", "pressure_bar",
        "raw_material_quality", "produced_units", "defect_flag",
    ],
    "defect_rate_by_plant_and_shift": ["plant_id", "operator_shift", "defect_flag"],
}

# Result order of each analysis, as (column, descending) pairs; keys last.
ORDER: dict[str, list[tuple[str, bool]]] = {
    "avg_output_by_machine": [("avg_output", True), ("machine_id", False)],
    "total_defects_by_machine": [("total_defects", True), ("machine_id", False)],
    "defect_rate_by_shift": [("operator_shift", False)],
    "units_by_plant": [("total_units", True), ("plant_id", False)],
    "top_defect_machine": [("total_defects", True), ("machine_id", False)],
    "defective_batches_sample": [("batch_id", False)],
}


def order_columns(name: str) -> list:
    """Sort expressions of an analysis's stated order; nulls sort last."""
    out = []
    for col, desc in ORDER.get(name, []):
        out.append(F.col(col).desc_nulls_last() if desc else F.col(col).asc_nulls_last())
    return out


def avg_output_by_machine(current: DataFrame) -> DataFrame:
    """Mean produced units per machine at 2 dp, highest first."""
    return (current.groupBy("machine_id")
            .agg(round_half_up(F.avg("produced_units"), 2).alias("avg_output"))
            .orderBy(*order_columns("avg_output_by_machine")))


def _defects_by_machine(current: DataFrame) -> DataFrame:
    return current.groupBy("machine_id").agg(
        F.coalesce(F.sum("defect_flag"), F.lit(0)).cast("bigint").alias("total_defects"))


def total_defects_by_machine(current: DataFrame) -> DataFrame:
    """Defective batches per machine, highest first; machines with none at 0."""
    return _defects_by_machine(current).orderBy(*order_columns("total_defects_by_machine"))


def defect_rate_by_shift(current: DataFrame) -> DataFrame:
    """Share of inspected batches flagged defective, per shift, at 4 dp."""
    return (current.groupBy("operator_shift")
            .agg(round_half_up(F.avg("defect_flag"), 4).alias("defect_rate"))
            .orderBy(*order_columns("defect_rate_by_shift")))


def units_by_plant(current: DataFrame) -> DataFrame:
    """Total produced units per plant, highest first."""
    return (current.groupBy("plant_id")
            .agg(F.sum("produced_units").cast("bigint").alias("total_units"))
            .orderBy(*order_columns("units_by_plant")))


def _defective(current: DataFrame) -> DataFrame:
    return current.where(F.col("defect_flag") == 1)


def defective_avg_temp(current: DataFrame) -> DataFrame:
    """Mean furnace temperature of defective batches at 2 dp; always one row."""
    return _defective(current).agg(
        round_half_up(F.avg(nan_to_null("furnace_temperature_c")), 2).alias("avg_temp"))


def defective_conditions(current: DataFrame) -> DataFrame:
    """Mean temperature, pressure, quality and line speed of defective batches."""
    return _defective(current).agg(
        round_half_up(F.avg(nan_to_null("furnace_temperature_c")), 2).alias("avg_temp"),
        round_half_up(F.avg(nan_to_null("pressure_bar")), 2).alias("avg_pressure"),
        round_half_up(F.avg(nan_to_null("raw_material_quality")), 2).alias("avg_quality"),
        round_half_up(F.avg(nan_to_null("line_speed_mps")), 2).alias("avg_line_speed"),
    )


def production_kpis(current: DataFrame) -> DataFrame:
    """Number of batches, number of defective batches, mean units at 2 dp."""
    return current.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_batches"),
        F.coalesce(F.sum("defect_flag"), F.lit(0)).cast("bigint").alias("total_defects"),
        round_half_up(F.avg("produced_units"), 2).alias("avg_produced_units"),
    )


def top_defect_machine(current: DataFrame, k: int = 1) -> DataFrame:
    """The k machines with most defects; ties by machine_id, null last."""
    return _defects_by_machine(current).orderBy(*order_columns("top_defect_machine")).limit(k)


def preview(current: DataFrame, n: int = 20) -> DataFrame:
    """The n current batches with the lowest batch_id, in that order."""
    return current.orderBy(F.col("batch_id").asc()).limit(n)


def defective_batches_sample(current: DataFrame, n: int = 10) -> DataFrame:
    """The n defective batches with the lowest batch_id, conditions at 2 dp."""
    return (_defective(current)
            .select(
                "batch_id", "machine_id", "plant_id",
                round_half_up(nan_to_null("furnace_temperature_c"), 2).alias("furnace_temperature_c"),
                round_half_up(nan_to_null("pressure_bar"), 2).alias("pressure_bar"),
                round_half_up(nan_to_null("raw_material_quality"), 2).alias("raw_material_quality"),
                "produced_units")
            .orderBy(F.col("batch_id").asc())
            .limit(n))


def round_float_columns(df: DataFrame, scale: int = 4) -> DataFrame:
    """Every double or float cell rounded half up to `scale` places; other
    columns unchanged, null stays null and NaN stays NaN."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            cols.append(round_half_up(F.col(field.name), scale).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


# Analyses of the dashboard menu, by name.
ANALYSES = {
    "avg_output_by_machine": avg_output_by_machine,
    "total_defects_by_machine": total_defects_by_machine,
    "defect_rate_by_shift": defect_rate_by_shift,
    "units_by_plant": units_by_plant,
    "defective_avg_temp": defective_avg_temp,
    "defective_conditions": defective_conditions,
    "production_kpis": production_kpis,
    "top_defect_machine": top_defect_machine,
    "defective_batches_sample": defective_batches_sample,
}


def late_arrivals_by_plant(batches: DataFrame, late_after_days: int = 1) -> DataFrame:
    """How late batch versions reach the store, per plant: versions (distinct
    batch_id and recorded_at), late_versions (recorded more than
    `late_after_days` days after the production day), late_share at 4 dp and
    max_delay_days. Highest late share first, ties by plant, null plant last.

    Copies are one version; the distinct runs on four narrow columns and
    combines map-side before its shuffle.
    """
    versions = batches.select("batch_id", "recorded_at", "plant_id", "production_date").distinct()
    delay = F.datediff(F.to_date(F.col("recorded_at")), F.col("production_date"))
    out = versions.groupBy("plant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.sum(F.when(delay > F.lit(late_after_days), 1).otherwise(0)).cast("bigint").alias("late_versions"),
        F.max(delay).cast("bigint").alias("max_delay_days"))
    out = out.withColumn("late_share", round_half_up(
        F.col("late_versions").cast("double") / F.col("versions").cast("double"), 4))
    return (out.select("plant_id", "versions", "late_versions", "late_share", "max_delay_days")
            .orderBy(F.col("late_share").desc_nulls_last(), F.col("plant_id").asc_nulls_last()))


def defect_rate_by_plant_and_shift(current: DataFrame) -> DataFrame:
    """Share of inspected batches flagged defective per plant and shift, at
    4 dp; keys as stored, null its own group; ordered by plant, then shift,
    nulls last."""
    return (current.groupBy("plant_id", "operator_shift")
            .agg(F.count(F.lit(1)).cast("bigint").alias("batches"),
                 round_half_up(F.avg("defect_flag"), 4).alias("defect_rate"))
            .orderBy(F.col("plant_id").asc_nulls_last(), F.col("operator_shift").asc_nulls_last()))
