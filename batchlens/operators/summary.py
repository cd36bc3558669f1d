"""Numeric profile of a table: count, mean, sd, min, quartiles, max per column.

Statistics skip null and NaN. The exact quartiles interpolate linearly
between the closest ranks, position (count - 1) q counted from 0, so 1, 2, 3,
4 gives 1.75, 2.5, 3.25.

Exact quartiles come from brackets. One pass over the table computes all
other statistics and a quantile sketch of fixed size per column, which bounds
every quartile from both sides. A second pass counts the values below and up to
each bracket, and only the few values inside one are ranked. A bracket that
misses its ranks is opened to the whole column. The approximate variant takes the
sketch's own quartiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from batchlens.functions.numeric import nan_to_null
from batchlens.operators.running import running_totals
from batchlens.storage import written

QUARTILES = (0.25, 0.5, 0.75)
SUMMARY_COLUMNS = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"]


@dataclass
class Bracket:
    """Bounds of the values at the ranks `first` and `last` of one column."""

    column: str
    q: float
    low: float
    high: float
    first: int
    last: int
    below: int = 0


def _value(column: str) -> Column:
    return nan_to_null(F.col(column).cast("double"))


def _profile(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float], accuracy: int) -> dict[str, Row]:
    """count, mean, std, min, max and approximate quantiles of every column, in
    one aggregate over the wide table: one row comes to the driver."""
    if not columns:
        return {}
    row = df.agg(*[F.struct(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.percentile_approx(v, list(quantiles), accuracy).alias("cuts")).alias(f"c{i}")
        for i, v in enumerate(map(_value, columns))]).first()
    return dict(zip(columns, row))


def _inside(b: Bracket) -> Column:
    return _value(b.column).between(b.low, b.high)


def _values_at_ranks(df: DataFrame, brackets: Sequence[Bracket]) -> dict[tuple[str, float], tuple[float, float]]:
    """The values at both ranks of every bracket, by column and q."""
    counts = df.agg(*[F.count_if(_value(b.column) < b.low) for b in brackets],
                    *[F.count_if(_value(b.column) <= b.high) for b in brackets]).first()
    found, ranked, missed = {}, [], []
    for b, below, up_to in zip(brackets, counts, counts[len(brackets):]):
        b.below = below
        if below > b.first or up_to <= b.last:
            missed.append(b)
        elif b.low == b.high:
            found[b.column, b.q] = b.low, b.low
        else:
            ranked.append(b)
    if ranked:
        near = df.filter(reduce(or_, map(_inside, ranked))).select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("bracket"), F.when(_inside(b), _value(b.column)).alias("value"))
            for i, b in enumerate(ranked)]))).filter("value is not null")
        ordered = running_totals(near.groupBy("bracket", "value").agg(F.count("*").alias("n")), "value", ["n"], ["bracket"])
        wanted = df.sparkSession.createDataFrame(
            [(i, rank - b.below) for i, b in enumerate(ranked) for rank in sorted({b.first, b.last})], "bracket int, rank long")
        # At most two values per bracket come to the driver.
        picked = ordered.join(F.broadcast(wanted), "bracket").filter(
            "rank >= n_before and rank < n_before + n").select("bracket", "rank", "value").collect()
        at = {(r["bracket"], r["rank"]): r["value"] for r in picked}
        for i, b in enumerate(ranked):
            found[b.column, b.q] = at[i, b.first - b.below], at[i, b.last - b.below]
    if missed:
        found |= _values_at_ranks(df, [replace(b, low=float("-inf"), high=float("inf")) for b in missed])
    return found


def exact_quantiles(df: DataFrame, profile: dict[str, Row], quantiles: Sequence[float]) -> dict[tuple[str, float], float]:
    """Interpolated quantiles by column and q; `profile` holds the counts and,
    for each quantile in turn, a lower and an upper bound."""
    brackets = []
    for column, stats in profile.items():
        for i, q in enumerate(quantiles if stats["count"] else ()):
            position = (stats["count"] - 1) * q
            brackets.append(Bracket(column, q, *stats["cuts"][2 * i:2 * i + 2], math.floor(position), math.ceil(position)))
    at = _values_at_ranks(df, brackets) if brackets else {}
    exact = {}
    for b in brackets:
        low, high = at[b.column, b.q]
        exact[b.column, b.q] = low + (high - low) * ((profile[b.column]["count"] - 1) * b.q - b.first) if low != high else low
    return exact


def numeric_summary(df: DataFrame, columns: Sequence[str], exact: bool = True,
                    accuracy: int = 10000) -> DataFrame:
    """One row per column: column_name, count, mean, std, min, p25, p50, p75, max.

    `accuracy` is that of the sketches: ranks are off by at most count /
    accuracy. With `exact=False` their quartiles are the result; otherwise they
    only bound it. `df` is computed once.
    """
    if exact:
        df = written(df.select(*columns))
        reach = 2 / accuracy
        profile = _profile(df, columns, [min(max(q + d, 0.0), 1.0) for q in QUARTILES for d in (-reach, reach)], accuracy)
        quartiles = exact_quantiles(df, profile, QUARTILES)
    else:
        profile = _profile(df, columns, QUARTILES, accuracy)
        quartiles = {(c, q): v for c, stats in profile.items() for q, v in zip(QUARTILES, stats["cuts"] or ())}
    rows = [(c, s["count"], s["mean"], s["std"], s["min"], *(quartiles.get((c, q)) for q in QUARTILES), s["max"])
            for c, s in profile.items()]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count long, " + ", ".join(f"{c} double" for c in SUMMARY_COLUMNS[2:])).coalesce(1)


def numeric_profile_by_group(df: DataFrame, group: str, columns: Sequence[str],
                             accuracy: int = 10000) -> DataFrame:
    """The numeric summary per value of `group` (null a group of its own):
    group, column_name, count, mean, std, min, p25, p50, p75, max, with
    approximate quartiles. Each (group, column) keeps a quantile sketch of
    fixed size that is merged map-side, so a group holding most rows costs
    no more memory than a small one."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in columns
    ])
    values = df.select(group, F.inline(pairs)).where(F.col("value").isNotNull())
    stats = values.groupBy(group, "column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", list(QUARTILES), accuracy).alias("_pq"),
        F.max("value").alias("max"))
    position = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (stats.select(group, "column_name", "count", "mean", "std", "min",
                         *[F.col("_pq")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUARTILES)],
                         "max", position.alias("_pos"))
            .orderBy(F.col(group).asc_nulls_last(), "_pos").drop("_pos"))
