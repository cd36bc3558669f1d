"""Column expressions for rounding and missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round half up (away from zero on a tie) to `scale` decimal places.

    Spark's `round` works on the decimal form of a double, so 2.675 gives
    2.68; NaN and null pass through unchanged.
    """
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def floor_round(col: Column, scale: int) -> Column:
    """`floor(x * 10^scale + 0.5) / 10^scale`: a rounding rule that every SQL
    engine evaluates alike, used where values must be reproducible elsewhere."""
    factor = float(10**scale)
    return F.floor(col * F.lit(factor) + F.lit(0.5)) / F.lit(factor)


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN turned into null, so statistics skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(col: Column | str) -> Column:
    """True when a double value is null or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def is_present(col: Column | str) -> Column:
    """True when a double value is neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)
