"""Connected components of links between documents or vectors, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.storage import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked node can reach.

    `links` has two id columns `a` and `b`; direction, repeats, self-links and
    order do not matter, and links with a null end are ignored. Returns id and
    component of every linked node but the smallest of each component.

    Rounds of two steps run until nothing changes: every node hands the
    smallest node it knows to its greater neighbours, then to its smaller ones.
    Chains take a logarithmic number of rounds. The smallest neighbour comes
    from an aggregate with map-side combining and returns by a join, which
    adaptive execution splits for nodes with very many links. Each round is
    checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def fingerprint(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a > b").distinct().checkpoint()
    before, now = None, fingerprint(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        handed_up = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = handed_up.groupBy("a").agg(F.min("b").alias("least"))
        pairs = (handed_up.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.toDF("a", "b")).filter("a > b").distinct().checkpoint())
        before, now = now, fingerprint(pairs)
    return pairs.toDF("id", "component")
