"""Intermediate results kept as tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from batchlens.storage import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """`df` written to a new Parquet folder under the checkpoint folder and read
    back. Like a checkpoint this cuts lineage and survives lost executors, but
    columns are compressed and later reads take only those they need."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
