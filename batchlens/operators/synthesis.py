"""Reproducible synthetic batch columns and stand-in labels.

Every value is a keyed draw (see `functions.draws`) on the row's key, so a
table of any size is generated in parallel, partition by partition, and the
same key always gets the same values. The default specification follows the
batch record: dates in 2024, two plants, four machines, three glass types,
process measurements, shifts, output and shipping.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions import draws
from batchlens.functions.numeric import floor_round
from batchlens.functions.rules import risk_score
from batchlens.schema import BATCH_COLUMNS, KEY, column_type


@dataclass(frozen=True)
class ColumnSpec:
    """One synthetic column.

    kind is one of 'uniform' (low, high, scale), 'normal' (mean, sd, scale),
    'integer' (low, high), 'category' (values) or 'date_offset' (start, days).
    """
    name: str
    kind: str
    params: dict = field(default_factory=dict)


# Default synthetic columns: the batch record's columns and their domains.
DEFAULT_SPEC: tuple[ColumnSpec, ...] = (
    ColumnSpec("production_date", "date_offset", {"start": "2024-01-01", "days": 365}),
    ColumnSpec("plant_id", "category", {"values": ["Plant_A", "Plant_B"]}),
    ColumnSpec("machine_id", "category", {"values": ["M1", "M2", "M3", "M4"]}),
    ColumnSpec("glass_type", "category", {"values": ["Tempered", "Laminated", "Float"]}),
    ColumnSpec("thickness_mm", "uniform", {"low": 2, "high": 12, "scale": 2}),
    ColumnSpec("furnace_temperature_c", "normal", {"mean": 1500, "sd": 50, "scale": 2}),
    ColumnSpec("cooling_time_sec", "uniform", {"low": 30, "high": 120, "scale": 2}),
    ColumnSpec("pressure_bar", "uniform", {"low": 1, "high": 5, "scale": 2}),
    ColumnSpec("line_speed_mps", "uniform", {"low": 1, "high": 10, "scale": 2}),
    ColumnSpec("raw_material_quality", "uniform", {"low": 0.7, "high": 1.0, "scale": 2}),
    ColumnSpec("operator_shift", "category", {"values": ["Day", "Night"]}),
    ColumnSpec("energy_consumption_kwh", "uniform", {"low": 500, "high": 1500, "scale": 2}),
    ColumnSpec("produced_units", "integer", {"low": 200, "high": 1000}),
    ColumnSpec("packing_delay_min", "uniform", {"low": 0, "high": 60, "scale": 2}),
    ColumnSpec("shipment_status", "category", {"values": ["On-Time", "Delayed"]}),
)


def _draw(spec: ColumnSpec, key: str, seed: int) -> Column:
    p = spec.params
    if spec.kind == "uniform":
        return draws.uniform(key, spec.name, p["low"], p["high"], p.get("scale"), seed)
    if spec.kind == "normal":
        return draws.normal(key, spec.name, p["mean"], p["sd"], p.get("scale"), seed)
    if spec.kind == "integer":
        return draws.integer(key, spec.name, p["low"], p["high"], seed)
    if spec.kind == "category":
        return draws.category(key, spec.name, list(p["values"]), seed)
    if spec.kind == "date_offset":
        return draws.date_offset(key, spec.name, p["start"], p["days"], seed)
    raise ValueError(f"unknown column kind {spec.kind!r}")


def seeded_columns(df: DataFrame, key: str = KEY, spec: tuple[ColumnSpec, ...] = DEFAULT_SPEC,
                   seed: int = 42) -> DataFrame:
    """`df` plus one column per spec entry, drawn from the key and the seed.
    A map: no shuffle, and the result does not depend on partitioning."""
    return df.select("*", *[_draw(s, key, seed).alias(s.name) for s in spec])


def label_draws(key: str, probability: Column, seed: int = 42) -> tuple[Column, Column]:
    """(defect_flag, defect_rate): the flag is 1 when u('defect_flag') is below
    the probability; the rate is the flag times 0.01 + 0.09 u('defect_rate'),
    rounded half up to 3 dp."""
    flag = (draws.keyed_uniform(key, "defect_flag", seed) < probability).cast("bigint")
    rate = floor_round(F.lit(0.01) + F.lit(0.09) * draws.keyed_uniform(key, "defect_rate", seed), 3)
    return flag, flag.cast("double") * rate


def seeded_labels(scored: DataFrame, key: str = KEY, probability: str = "risk_score",
                  seed: int = 42) -> DataFrame:
    """key, the probability, and labels drawn from it (see `label_draws`)."""
    flag, rate = label_draws(key, F.col(probability), seed)
    return scored.select(key, probability, flag.alias("defect_flag"), rate.alias("defect_rate"))


def synthetic_batches(keys: DataFrame, key: str = KEY, seed: int = 42) -> DataFrame:
    """A synthetic batch per key: the 18 record columns, the rule score and
    drawn labels, all in projections over the keys."""
    base = seeded_columns(keys.select(F.col(key).cast("bigint").alias(KEY)), KEY, DEFAULT_SPEC, seed)
    scored = base.withColumn("risk_score", risk_score())
    flag, rate = label_draws(KEY, F.col("risk_score"), seed)
    full = scored.withColumn("defect_flag", flag).withColumn("defect_rate", rate)
    return full.select(*[F.col(c).cast(column_type(c)).alias(c) for c in BATCH_COLUMNS], "risk_score")
