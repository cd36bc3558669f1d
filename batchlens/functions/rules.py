"""The plant's rule score of defect risk.

Each test that holds adds its weight: furnace temperature above 1550 adds 0.3,
pressure above 4 adds 0.2, raw material quality below 0.8 adds 0.2, and the
night shift adds 0.1. Comparisons are strict, and a null or NaN input adds
nothing. Weights are kept in whole tenths and summed as integers, so the score
is the exact nearest double (0.7, not 0.7000000000000001).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RiskRule:
    column: str
    op: str  # ">", "<" or "=="
    threshold: float | str
    tenths: int


# The plant's rules: column, comparison, threshold, weight in tenths.
DEFAULT_RULES: tuple[RiskRule, ...] = (
    RiskRule("furnace_temperature_c", ">", 1550.0, 3),
    RiskRule("pressure_bar", ">", 4.0, 2),
    RiskRule("raw_material_quality", "<", 0.8, 2),
    RiskRule("operator_shift", "==", "Night", 1),
)


def _test(rule: RiskRule) -> Column:
    c = F.col(rule.column)
    if rule.op == "==":
        return c == F.lit(rule.threshold)
    # Spark orders NaN above every number, so NaN must be excluded explicitly.
    present = c.isNotNull() & ~F.isnan(c)
    if rule.op == ">":
        return present & (c > F.lit(rule.threshold))
    if rule.op == "<":
        return present & (c < F.lit(rule.threshold))
    raise ValueError(f"unknown comparison {rule.op!r}")


def risk_score(rules: tuple[RiskRule, ...] = DEFAULT_RULES) -> Column:
    """Rule score in 0..sum of weights, as a double."""
    tenths = F.lit(0)
    for rule in rules:
        tenths = tenths + F.when(_test(rule), F.lit(rule.tenths)).otherwise(F.lit(0))
    return (tenths.cast("double") / F.lit(10.0)).alias("risk_score")
