"""Readers for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.schema import BATCH_VERSION_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch feed: every recorded version of every batch, 19 columns."""
    return read_table(spark, data_dir, "batches").select(*BATCH_VERSION_COLUMNS)


def read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def read_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the CSV export files: export_id, line_no, line."""
    return read_table(spark, data_dir, "batch_exports")
