"""Reduce the batch feed to current state: one row per batch, latest version.

A batch can be recorded several times; the version with the greatest
`recorded_at` is the valid one, and rows equal in `batch_id` and
`recorded_at` are copies. The reduction is a grouped `max` over a struct that
leads with `recorded_at`, so Spark combines map-side before the shuffle (copies
and superseded versions never cross the network) and the result does not
depend on row order or partitioning. Pass only the columns a query needs: the
struct carries them through the shuffle, and fewer columns mean less shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.schema import BATCH_VERSION_COLUMNS, KEY, RECORDED_AT

_LATEST = "_latest"


def latest_versions(batches: DataFrame, columns: Sequence[str] | None = None,
                    key: str = KEY, order: str = RECORDED_AT) -> DataFrame:
    """Per `key`, the row with the greatest `order`; returns key + `columns`.

    With `columns=None` every stored column is kept, in stored order.
    """
    if columns is None:
        columns = [c for c in batches.columns if c != key]
    carried = [c for c in columns if c not in (key, order)]
    latest = batches.groupBy(key).agg(
        F.max(F.struct(F.col(order), *[F.col(c) for c in carried])).alias(_LATEST)
    )
    out = [F.col(key)] + [F.col(f"{_LATEST}.{c}").alias(c) for c in columns if c != key]
    return latest.select(*out)


def current_batches(batches: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of the feed, all 19 columns unless `columns` narrows it."""
    if columns is None:
        columns = [c for c in BATCH_VERSION_COLUMNS if c in batches.columns]
    return latest_versions(batches, columns)


def with_validity(batches: DataFrame, key: str = KEY, order: str = RECORDED_AT) -> DataFrame:
    """Every version of the feed with `valid_until`, when a later version of the
    same batch was recorded (null for the current one), and `first_recorded`,
    when the batch was first heard of. Copies of a version count once; they are
    dropped before versions of a batch meet in one task."""
    versions = Window.partitionBy(key)
    return batches.dropDuplicates([key, order]).select(
        "*", F.lead(order).over(versions.orderBy(order)).alias("valid_until"),
        F.min(order).over(versions).alias("first_recorded"))


def valid_before(moment: Column, order: str = RECORDED_AT) -> Column:
    """Whether a version was the latest of those recorded before `moment`."""
    return (F.col(order) < moment) & (F.col("valid_until").isNull() | (F.col("valid_until") >= moment))


# Reference SQL (DuckDB) of the current state, over a view named `batches`.
CURRENT_BATCHES_SQL = (
    "SELECT * FROM batches "
    "QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY recorded_at DESC) = 1"
)
