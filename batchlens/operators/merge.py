"""Merge batch rows from the CSV exports into current batches.

Exports are newer than every stored version, so for a batch present in the
loaded exports the export row wins (highest export_id, then highest line_no);
other batches keep their current row. Both sides are unioned and reduced in
one grouped `max` over a struct that leads with the precedence (source rank,
then recorded_at or export position), so the merge is one shuffle on
batch_id with map-side combine, and running it twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.schema import BATCH_COLUMNS, KEY

_ROW = "_row"


def merge_exports(batches: DataFrame, exports_rows: DataFrame) -> DataFrame:
    """One row per batch_id of either side: the 18 columns and `source`.

    `batches` is the stored feed (any number of versions per batch);
    `exports_rows` holds loaded export rows with export_id and line_no.
    """
    carried = [c for c in BATCH_COLUMNS if c != KEY]
    stored = batches.select(
        KEY,
        F.struct(
            F.lit(0).alias("rank"),
            F.col("recorded_at").alias("recorded_at"),
            F.lit(None).cast("bigint").alias("export_id"),
            F.lit(None).cast("bigint").alias("line_no"),
            *[F.col(c) for c in carried],
            F.lit("batches").alias("source"),
        ).alias(_ROW),
    )
    exported = exports_rows.where(F.col(KEY).isNotNull()).select(
        KEY,
        F.struct(
            F.lit(1).alias("rank"),
            F.lit(None).cast("timestamp_ntz").alias("recorded_at"),
            F.col("export_id").cast("bigint").alias("export_id"),
            F.col("line_no").cast("bigint").alias("line_no"),
            *[F.col(c) for c in carried],
            F.lit("exports").alias("source"),
        ).alias(_ROW),
    )
    merged = stored.unionByName(exported).groupBy(KEY).agg(F.max(_ROW).alias(_ROW))
    return merged.select(KEY, *[F.col(f"{_ROW}.{c}").alias(c) for c in carried],
                         F.col(f"{_ROW}.source").alias("source"))
