"""Keep the current batch table up to date as batch versions stream in.

The stream is a grouped `max` per batch, so Spark's state store holds the newest
version of every batch and the checkpoint remembers it across stops. Each
micro-batch appends the newest versions of the batches it touched to the
target, a plain Parquet folder. Readers keep the newest row per batch. A
micro-batch that is repeated after a failure, or a new checkpoint that starts
over, appends rows that the target already has, and late older versions lose
against the state: neither changes what readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.operators.versions import latest_versions
from batchlens.schema import BATCH_VERSION_COLUMNS, BATCH_VERSION_SCHEMA
from batchlens.streaming.appends import run_to_end
from batchlens.streaming.sources import file_stream


def batch_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The batch feed as a stream of the Parquet files in `source_dir` (those
    matching `file_glob` when given), oldest file first."""
    return file_stream(spark, source_dir, BATCH_VERSION_SCHEMA, file_glob,
                       max_files_per_trigger).select(*BATCH_VERSION_COLUMNS)


def run_current_state(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      timeout_s: float | None = None) -> None:
    """Process every batch version available in `source_dir` now, resuming
    from `checkpoint`, then stop."""
    def append(newest: DataFrame, _: int) -> None:
        newest.write.mode("append").parquet(target)

    newest = latest_versions(batch_stream(spark, source_dir, file_glob, max_files_per_trigger))
    run_to_end(newest.writeStream.outputMode("update").foreachBatch(append), checkpoint, timeout_s)


def current_state(spark: SparkSession, target: str) -> DataFrame:
    """Current batches as far as the stream has come: the newest version of each."""
    return latest_versions(spark.read.schema(BATCH_VERSION_SCHEMA).parquet(target))
