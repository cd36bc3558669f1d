"""Exact duplicate texts, with frequent texts split off before the shuffle.

Texts are compared by their SHA-256 digest. A few texts may make up a large
part of a corpus, and grouping by digest would send each of them to one task.
So a frequent-items sketch (Misra-Gries, Spark's `approx_top_k`) names at most
`FREQUENT` candidate digests, one aggregate with map-side combining finds
each candidate's exact winner and count, and those few rows are broadcast:
rows with a frequent digest are decided where they lie. Only the remaining
digests are shuffled, and each of them is rare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.storage import ensure_checkpoint_dir

FREQUENT = 1000      # digests that may be broadcast
TRACKED = 4000       # counters of each sketch; a digest above 1/3000 of the rows is always found
SKETCH_GROUPS = 64   # sketches of as many groups of partitions; what one group finds frequent is a candidate


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Candidates for frequent digests: one column `digest`, at most FREQUENT rows."""
    return (
        digests.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part"))
        .agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {TRACKED})").alias("top"))
        .select(F.explode("top").alias("top"))
        .groupBy(F.col("top.item").alias("digest")).agg(F.sum("top.count").alias("rows"))
        .filter("rows > 1").orderBy(F.desc("rows"), "digest").limit(FREQUENT)
        .select("digest")
    )


def exact_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Group rows with identical texts; the greatest id of a group stays.

    Returns one row per input row: id, keep_id, group_size, kept, digest
    (lower-case hex SHA-256 of the text in UTF-8). A null text counts as
    empty. A null id never wins over another one. Rows that repeat both id and
    text share their flags. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    digests = docs.select(
        F.col(id_col).alias("id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("digest")).checkpoint()
    group = [F.max("id").alias("keep_id"), F.count("*").alias("group_size")]
    candidates = frequent_digests(digests).checkpoint()
    winners = (digests.join(F.broadcast(candidates), "digest", "left_semi")
               .groupBy("digest").agg(*group).checkpoint())
    frequent = digests.join(F.broadcast(winners), "digest").select("id", "digest", "keep_id", "group_size")
    same_text = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners), "digest", "left_anti").select(
        "id", "digest", F.max("id").over(same_text).alias("keep_id"),
        F.count("*").over(same_text).alias("group_size"))
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
