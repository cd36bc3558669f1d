"""Helpers for writing the reference SQL kept beside each job.

The reference statements are DuckDB SQL over the data folder's tables
registered as views under their own names; tests run them and compare the
results with the Spark jobs.
"""

from __future__ import annotations

from batchlens.operators.versions import CURRENT_BATCHES_SQL


def half_up(expr: str, scale: int) -> str:
    """DuckDB expression rounding a double half up on its decimal form, as
    Spark's `round` does."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {scale}) AS DOUBLE)"


def no_nan(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


def with_current(body: str) -> str:
    """`body` with a CTE `current` of current batches."""
    return f"WITH current AS ({CURRENT_BATCHES_SQL}) {body}"


def keyed_uniform(key: str, name: str, seed: int = 42) -> str:
    """The keyed draw u(name) in DuckDB."""
    return (f"((CAST('0x' || substr(md5('{seed}:{name}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"
            f" + 5e-1) / 4294967296e0)")
