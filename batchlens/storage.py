"""Where jobs keep what they write: tables, models, checkpoints.

Everything goes under shared storage that every executor can reach:

* Tables, CSV output and models go under the output root, the session's
  `batchlens.output.dir` if set, else Spark's warehouse folder.
* Lineage cuts and streaming checkpoints go under the cluster's
  `spark.checkpoint.dir`; only when the session has none does the library
  fall back to a folder under the output root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "batchlens.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{output_root(spark)}/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable: keep the cluster's directory, or
    point Spark at the fallback folder when the session has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job that writes `name`."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"


def stable_location(spark: SparkSession, name: str, *identity: str) -> str:
    """A folder for `name` that is the same on every run over the same inputs."""
    digest = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{output_root(spark)}/{name}/{digest}"


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A new checkpoint folder for a streaming query."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """`df` written to a new Parquet folder under the checkpoint folder and read
    back: computed once, safe from lost executors, and later reads take only the
    columns that they need."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
