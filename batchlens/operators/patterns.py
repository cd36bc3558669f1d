"""Combinations of conditions under which batches turn out defective.

A batch meets at most one condition per column, so a set of conditions is a
choice of columns with a value for each. Batches are first counted per
combination of all columns, which shrinks any feed to the few combinations that
occur; conditions too rare to be in any listed set are left out before that. Sets
of up to three conditions are then counted over these combinations, as numbers.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.numeric import is_present
from batchlens.storage import written

CODES = ("plant_id", "machine_id", "glass_type", "operator_shift")
# Cuts between the bands of each measurement, and whether a value on a cut lies above it.
BANDS: dict[str, tuple[tuple[float, ...], bool]] = {
    "furnace_temperature_c": ((1450.0, 1500.0, 1550.0), False),
    "pressure_bar": ((2.0, 3.0, 4.0), False),
    "raw_material_quality": ((0.8, 0.9), True),
    "line_speed_mps": ((4.0, 7.0), False),
    "cooling_time_sec": ((60.0, 90.0), False),
}
LARGEST_SET = 3
LEAST_SHARE = 0.01


def band(column: str, cuts: Sequence[float], on_cut: bool) -> Column:
    """Number of cuts below the value, or at it if `on_cut`; null without a value."""
    value = F.col(column)
    above = sum(((value >= c) if on_cut else (value > c)).cast("int") for c in cuts)
    return F.when(is_present(column), above)


def _lists(values: Sequence[Sequence], kind: str) -> Column:
    return F.array(*[F.array(*map(F.lit, v)).cast(f"array<{kind}>") for v in values])


def defect_patterns(batches: DataFrame, label: str = "defect_flag", codes: Sequence[str] = CODES,
                    bands: Mapping[str, tuple[Sequence[float], bool]] = BANDS,
                    least_share: float = LEAST_SHARE) -> DataFrame:
    """conditions, batches, defects, share and lift of every set of one to three
    conditions that at least `least_share` of the labelled batches meet, highest
    share first. An empty table gives no rows."""
    columns = sorted([*codes, *bands])
    conditions = {c: F.col(c).cast("string") for c in codes} | {
        c: band(c, cuts, on_cut).cast("string") for c, (cuts, on_cut) in bands.items()}
    rows = written(batches.filter(F.col(label).isNotNull()).select(
        *[conditions[c].alias(c) for c in columns], (F.col(label) == 1).cast("long").alias("defect")))
    total, defects = rows.agg(F.count("*"), F.sum("defect")).first()
    least = total * least_share
    # At most 1 / least_share values per column come to the driver.
    single = rows.select(F.posexplode(F.array(*columns)).alias("place", "value")).filter("value is not null").groupBy(
        "place", "value").agg(F.count("*").alias("n")).filter(F.col("n") >= least).collect()
    frequent = [sorted(r["value"] for r in single if r["place"] == i) for i in range(len(columns))]
    width = max(map(len, frequent), default=0) + 1

    # Every condition as its number within the column, from 1; 0 for rare or missing ones.
    numbers = [F.coalesce(F.array_position(F.lit(values).cast("array<string>"), F.col(c)), F.lit(0)).cast("long")
               if values else F.lit(0).cast("long") for c, values in zip(columns, frequent)]
    cells = rows.select(F.array(*numbers, F.lit(0).cast("long")).alias("met"), "defect").groupBy("met").agg(
        F.count("*").alias("batches"), F.sum("defect").alias("defects"))
    # Column choices of one to three; the place after the last column stands for none.
    none = len(columns)
    choices = [(*c, *[none] * (LARGEST_SET - size)) for size in range(1, LARGEST_SET + 1)
               for c in itertools.combinations(range(none), size)]
    met = [F.element_at("met", F.element_at("choice", i + 1) + 1) for i in range(LARGEST_SET)]
    all_met = [(m > 0) | (F.element_at("choice", i + 1) == none) for i, m in enumerate(met)]
    sets = cells.select("met", "batches", "defects", F.explode(_lists(choices, "int")).alias("choice")).filter(
        all_met[0] & all_met[1] & all_met[2]).groupBy(
        (F.element_at("choice", 1) * (none + 1) ** 2 + F.element_at("choice", 2) * (none + 1)
         + F.element_at("choice", 3)).alias("columns"),
        (met[0] * width ** 2 + met[1] * width + met[2]).alias("values")).agg(
        F.sum("batches").alias("batches"), F.sum("defects").alias("defects")).filter(F.col("batches") >= least)

    def part(i: int) -> Column:
        """The i-th condition of a set as text, null if it has fewer."""
        column = (F.col("columns") / (none + 1) ** (LARGEST_SET - 1 - i)).cast("long") % (none + 1)
        value = (F.col("values") / width ** (LARGEST_SET - 1 - i)).cast("long") % width
        names = _lists([[f"{c}={v}" for v in values] for c, values in zip(columns, frequent)], "string")
        return F.get(F.get(names, column.cast("int")), (value - 1).cast("int"))

    share = F.col("defects") / F.col("batches")
    return sets.select(F.concat_ws(" & ", *map(part, range(LARGEST_SET))).alias("conditions"), "batches", "defects",
                       share.alias("share"), F.try_divide(share, F.lit((defects or 0) / max(total, 1))).alias("lift")
                       ).orderBy(F.desc("share"), "conditions")
