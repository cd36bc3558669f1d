"""Mix sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document of a source with
`target / source_size = c` is wanted `c` times on average; the whole part of
`c` is taken for certain and the rest is a copy probability to round to 0 or 1.
Rounding documents independently would miss the target by the noise of all
documents. Pivotal rounding instead pairs two open documents and moves words
(probability x size) from one to the other, in a random direction that keeps
both expectations, until one of them is settled at 0 or 1; the other stays
open and meets the next. The words taken stay constant throughout, so a source
ends within one document of its target.

The pairing runs as a reduction tree: documents are dealt to groups of about
`GROUP_ROWS` by a hash of their id within their source, every group settles
all but at most one document, and the open ones of up to `GROUP_ROWS` groups
meet in the next level. A source that holds most of the corpus is spread over
many groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.storage import ensure_checkpoint_dir

GROUP_ROWS = 4096
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0



def source_targets(sizes: Iterable[tuple[str | None, int]], weights: Sequence[float] = WEIGHTS,
                   share: float = SHARE, most: float = MOST_COPIES) -> dict[str | None, float]:
    """Target words of each source: `share` times all words, dealt in
    proportion to `weights`, which repeat over the sources in code point order
    with null last. No target exceeds `most` times its source's words; what
    lies above is dealt again among the others by weight."""
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    limits = {name: most * size for name, size in ordered}
    weight = {name: weights[i % len(weights)] for i, (name, _) in enumerate(ordered)}
    left = share * sum(size for _, size in ordered)
    targets: dict[str | None, float] = {}
    open_sources = set(limits)
    while open_sources:
        per_weight = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * per_weight >= limits[s]}
        if not full:
            return targets | {s: weight[s] * per_weight for s in open_sources}
        targets |= {s: limits[s] for s in full}
        left = max(0.0, left - sum(limits[s] for s in full))
        open_sources -= full
    return targets


def pivotal_round(size: np.ndarray, chance: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Round copy probabilities in order; returns 0.0 or 1.0 per document, and
    for at most one document the probability that is still open."""
    out = chance.astype(float).copy()
    held = -1
    for i in range(len(out)):
        if not 0.0 < out[i] < 1.0:
            continue
        if held < 0:
            held = i
            continue
        p, q, v, w = out[held], out[i], size[held], size[i]
        up = min(v * (1 - p), w * q)      # words the held document can gain from this one
        down = min(v * p, w * (1 - q))    # words it can give
        if draw[i] * (up + down) < down:
            full = v * (1 - p) <= w * q
            out[held], out[i] = (1.0, q - up / w) if full else (p + up / v, 0.0)
        else:
            empty = v * p <= w * (1 - q)
            out[held], out[i] = (0.0, q + down / w) if empty else (p - down / v, 1.0)
        still = [k for k in (held, i) if 1e-12 < out[k] < 1 - 1e-12]
        for k in (held, i):
            if k not in still:
                out[k] = round(out[k])
        held = still[0] if still else -1
    return out


def _settle_group(rows: pa.Table) -> pa.Table:
    # Large documents first: the document left open at the end is then small.
    rows = rows.sort_by([("size", "descending"), ("draw", "ascending"), ("order", "ascending")])
    chance, base = rows["extra"].to_numpy(), rows["base"].to_numpy()
    rounded = pivotal_round(rows["size"].to_numpy().astype(float), chance, rows["draw"].to_numpy())
    open_still = (rounded != 0.0) & (rounded != 1.0)
    taken = pa.array((base + np.where(open_still, 0, rounded)).astype("int32"), mask=open_still)
    return rows.set_column(rows.schema.get_field_index("extra"), "extra", pa.array(rounded)).append_column("taken", taken)


def mix(docs: DataFrame, id_col: str, source_col: str, size: F.Column | str, *,
        weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
        seed: int = 42, key_col: str | None = None, content: F.Column | None = None) -> DataFrame:
    """Copies of every document that bring each source to its target.

    `size` is the column (or expression) with a document's words. Returns one
    row per input row: id, source, size, source_size, target, copies. Null
    sources form one source. Documents without words get the whole part of
    their copies. Repeated ids count as separate documents. An empty table
    gives an empty result. Reruns over the same rows give the same copies,
    however the rows are partitioned. `key_col` names a further column to return,
    which tells rows with the same id apart. `content` does so too and is the same
    in every run, such as a hash of the text: where ids are missing or repeated, it
    decides the draws and spreads the rows over groups.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    size = F.col(size) if isinstance(size, str) else size
    key_cols = [key_col] if key_col else []
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                        F.xxhash64(F.lit(seed), F.col(id_col), F.lit(0) if content is None else content).alias("order"),
                        *[F.col(c).alias("key") for c in key_cols]).checkpoint()
    # One row per source comes to the driver.
    totals = {r["source"]: (r["words"], r["docs"]) for r in
              sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()}
    targets = source_targets([(s, words) for s, (words, _) in totals.items()], weights, share, most)
    plan = spark.createDataFrame(
        [(s, words, targets[s], targets[s] / words if words else 0.0, -(-n // GROUP_ROWS))
         for s, (words, n) in totals.items()],
        "for_source string, source_size long, target double, wanted double, groups long")

    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("for_source"))).select(
        "id", "source", "size", "order",
        F.when(F.col("size") > 0, F.col("wanted") - F.floor("wanted")).otherwise(0.0).alias("extra"),
        F.floor("wanted").cast("int").alias("base"),
        (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("order")), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("draw"),
        F.pmod("order", F.col("groups")).alias("deal"), *["key" for _ in key_cols])
    settled_rows = T.StructType([*rows.schema]).add("taken", "integer")
    most_groups = max((-(-n // GROUP_ROWS) for _, n in totals.values()), default=1)
    settled = None
    while True:
        level = rows.groupBy("source", "deal").applyInArrow(_settle_group, settled_rows).checkpoint()
        done = level.filter(F.col("taken").isNotNull())
        settled = done if settled is None else settled.unionByName(done)
        still_open = level.filter(F.col("taken").isNull())
        if most_groups == 1:
            break
        most_groups = -(-most_groups // GROUP_ROWS)
        rows = still_open.drop("taken").withColumn("deal", F.floor(F.col("deal") / GROUP_ROWS))
    last = still_open.withColumn("taken", F.col("base") + (F.col("draw") < F.col("extra")).cast("int"))
    return settled.unionByName(last).join(plan, F.col("source").eqNullSafe(F.col("for_source"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        F.col("taken").alias("copies"), *[F.col("key").alias(c) for c in key_cols])
