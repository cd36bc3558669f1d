"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "batchlens",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """Session with adaptive execution on and the web UI off.

    Adaptive execution coalesces small shuffle partitions, turns joins into
    broadcast joins when a side proves small at run time, and splits skewed
    partitions. Coalesced partitions may be as small as 64 KB: several jobs
    shrink the data in a shuffle (distinct ids, one row per batch) and then
    spend CPU on every row (keyed md5 draws, domain checks), and merging such
    output into one or two partitions would leave the other cores idle.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
