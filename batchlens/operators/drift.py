"""How far samples of a measured value have moved from a reference sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.storage import ensure_checkpoint_dir


def greatest_share_gap(reference: DataFrame, samples: DataFrame) -> DataFrame:
    """The two-sample Kolmogorov-Smirnov distance per feature and month.

    `reference` holds (feature, value), `samples` (feature, month, value), both
    without null or NaN values. Returns feature, month and drift: the greatest
    difference, over all numbers x, between the two shares of values at most x;
    null for a feature without reference values.

    Equal values are counted together and range-partitioned. Running counts
    inside a partition plus the totals of the partitions before it give every
    share, so no task holds a whole feature. A month's share changes only at its
    own values, so the gap is greatest at one of them or just below it.
    """
    ensure_checkpoint_dir(reference.sparkSession)
    month = F.lit(None).cast("date").alias("month")   # reference rows have no month
    counted = reference.select("feature", month, "value").unionByName(samples).groupBy(
        "feature", "month", "value").agg(F.count("*").alias("n"))
    # The partition numbers are stored: another range partitioning would draw other bounds.
    ranged = counted.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    known = F.when(F.col("month").isNull(), F.col("n"))

    def total(of, *keys):
        return F.coalesce(F.sum(of).over(Window.partitionBy(*keys)), F.lit(0))

    def up_to(of, *keys):
        return F.coalesce(F.sum(of).over(Window.partitionBy(*keys).orderBy("value")), F.lit(0))

    def in_earlier_parts(of, *keys):
        earlier = Window.partitionBy(*keys).orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(of).over(earlier), F.lit(0))

    within = ranged.select(
        "feature", "month", "part", "n", total(known, "part", "feature", "value").alias("known_here"),
        up_to(known, "part", "feature").alias("known"), up_to("n", "part", "feature", "month").alias("seen"))
    parts = ranged.groupBy("feature", "month", "part").agg(F.sum("n").alias("n")).select(
        "feature", "month", "part", in_earlier_parts(known, "feature").alias("known_before"),
        in_earlier_parts("n", "feature", "month").alias("seen_before"),
        total(known, "feature").alias("all_known"), total("n", "feature", "month").alias("all_seen"))
    known, seen = F.col("known_before") + F.col("known"), F.col("seen_before") + F.col("seen")
    gap = lambda a, b: F.abs(F.try_divide(a, F.col("all_known")) - b / F.col("all_seen"))
    return within.join(parts, ["feature", "month", "part"]).groupBy("feature", "month").agg(
        F.max(F.greatest(gap(known, seen), gap(known - F.col("known_here"), seen - F.col("n")))).alias("drift"))
