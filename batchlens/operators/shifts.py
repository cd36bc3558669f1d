"""Lasting rises of a share, found by cumulative sums.

Day by day, the sum grows by how many standard errors the day's defects lie above
the usual share, less an allowance, and never falls below 0. Small but steady
rises add up until the sum passes the limit; a single bad day does not.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOWANCE = 0.5
LIMIT = 5.0


def rises(days: pd.DataFrame, allowance: float = ALLOWANCE, limit: float = LIMIT) -> list[tuple]:
    """started_on, detected_on, inspected and defects of every rise in `days`
    (day, n, d), which are in order. After a rise the sum starts again at 0."""
    usual = days["d"].sum() / days["n"].sum()
    found, total, start, inspected, defects = [], 0.0, None, 0, 0
    if not 0 < usual < 1:
        return found
    for day, n, d in zip(days["day"], days["n"].tolist(), days["d"].tolist()):
        if total == 0:
            start, inspected, defects = day, 0, 0
        inspected, defects = inspected + n, defects + d
        total = max(0.0, total + (d - n * usual) / math.sqrt(n * usual * (1 - usual)) - allowance)
        if total > limit:
            found.append((start, day, inspected, defects))
            total = 0.0
    return found


def defect_shift_points(current: DataFrame, group: str = "machine_id", day: str = "production_date",
                        label: str = "defect_flag") -> DataFrame:
    """One row per lasting rise of a machine's share of defective batches: the
    machine, started_on, detected_on, inspected, defects, share and usual_share.

    Batches are first counted per machine and day, so a task holds one row per day
    of a machine, however many batches it made.
    """
    days = current.filter(F.col(label).isNotNull()).groupBy(F.col(group).alias("machine"), F.col(day).alias("day")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col(label) == 1, 1)).alias("d"))

    def of_machine(own: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(rises(own.sort_values("day")), columns=["started_on", "detected_on", "inspected", "defects"])
        found.insert(0, "machine", own["machine"].iloc[0])
        return found.assign(usual_share=own["d"].sum() / own["n"].sum())

    kind = dict(current.dtypes)[group]
    found = days.groupBy("machine").applyInPandas(
        of_machine, f"machine {kind}, started_on date, detected_on date, inspected long, defects long, usual_share double")
    return found.select(F.col("machine").alias(group), "started_on", "detected_on", "inspected", "defects",
                        (F.col("defects") / F.col("inspected")).alias("share"), "usual_share")
