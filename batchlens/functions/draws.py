"""Reproducible per-row random draws keyed by a row's own key.

A draw depends only on the seed, a name and the key, never on partitioning or
row order, so the same table gives the same values on any cluster, and other
SQL engines can recompute them. u(name) is (h + 0.5) / 2^32, where h is the
integer value of the first 8 hex digits of md5('<seed>:<name>:<key>').
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.functions.numeric import floor_round

TWO_POW_32 = float(2**32)


def keyed_uniform(key: Column | str, name: str, seed: int = 42) -> Column:
    """Uniform draw in (0, 1) for each row, from the md5 of seed, name and key."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{name}:"), k.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def uniform(key: Column | str, name: str, low: float, high: float, scale: int | None,
            seed: int = 42) -> Column:
    """Uniform value in [low, high], rounded half up to `scale` places."""
    x = F.lit(float(low)) + F.lit(float(high - low)) * keyed_uniform(key, name, seed)
    return x if scale is None else floor_round(x, scale)


def normal(key: Column | str, name: str, mean: float, sd: float, scale: int | None,
           seed: int = 42) -> Column:
    """Normal value by the Box-Muller transform of two keyed draws."""
    u1 = keyed_uniform(key, name, seed)
    u2 = keyed_uniform(key, f"{name}#2", seed)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    x = F.lit(float(mean)) + F.lit(float(sd)) * z
    return x if scale is None else floor_round(x, scale)


def integer(key: Column | str, name: str, low: int, high: int, seed: int = 42) -> Column:
    """Whole number in [low, high], both ends included."""
    span = high - low + 1
    return (F.lit(low) + F.floor(keyed_uniform(key, name, seed) * F.lit(float(span)))).cast("bigint")


def category(key: Column | str, name: str, values: list[str], seed: int = 42) -> Column:
    """One of `values`, each equally likely."""
    idx = F.floor(keyed_uniform(key, name, seed) * F.lit(float(len(values)))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def date_offset(key: Column | str, name: str, start: str, max_days: int, seed: int = 42) -> Column:
    """`start` plus 0..max_days days, both ends included."""
    return F.date_add(F.to_date(F.lit(start)), integer(key, name, 0, max_days, seed).cast("int"))
