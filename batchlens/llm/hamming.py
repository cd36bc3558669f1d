"""Near-duplicate vectors: balanced binary codes, multi-index Hamming tables, exact cosine.

1. Iterative quantisation learns, on a bounded sample and for each length of
   vectors, rotations of the centred vectors whose signs make balanced codes that
   stay close for close vectors. Lengths with fewer sampled vectors than bits take
   random directions.
2. The codes are cut into parts, one per table. Vectors meet where a whole part
   agrees. Parts grow with the logarithm of the number of vectors, so that a part is
   shared by about one other vector by chance however large the table is, and
   there are as many tables as it takes to find links at the threshold.
3. Pairs whose first codes are close are compared by the original vectors.

Equal vectors are one node before any of this, so copies never multiply into
pairs. Where many vectors share a part, they are compared in blocks of bounded size
that hand on one row per vector, its number of links and one link of a tree that
holds the block's groups together, not a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.components import components
from batchlens.llm.stored import stored

SIMILARITY = 0.95
BITS = 64              # of one code
FARTHEST = 20          # differing bits of the first codes above which a pair is not compared
RECALL = 0.998         # share of the pairs right at the threshold that the tables should find
SAMPLE = 5_000         # vectors, about, that the rotations are learned from
ROUNDS = 30
CROWDED = 64           # vectors that share a part, above which they are compared in blocks
BLOCK = 500            # vectors, about, in each of the two halves of a block


def tables_for(vectors: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a part and number of tables. A bit differs between two vectors as
    often as a random plane separates them: their angle as a share of a half turn."""
    part = max(8, math.ceil(math.log2(max(vectors, 1))))
    agree = (1 - math.acos(similarity) / math.pi) ** part
    return part, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def learn_codes(vectors: np.ndarray, bits: int = BITS, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions x bits) by iterative quantisation: turn
    the principal directions until the signs fit the projected vectors best. Each
    seed starts from, and ends in, another rotation."""
    dimensions = vectors.shape[1]
    rng = np.random.default_rng(seed)
    if not len(vectors):
        return np.zeros(dimensions), rng.normal(size=(dimensions, bits))
    mean = vectors.mean(axis=0)
    centred = vectors - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1][:, :bits]
    if dimensions < bits:   # fewer directions than bits: random mixtures fill up
        directions = np.column_stack([directions, rng.normal(size=(dimensions, bits - dimensions))])
    projected = centred @ directions
    rotation, _ = np.linalg.qr(rng.normal(size=(bits, bits)))
    for _ in range(ROUNDS):
        u, _, v = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (u @ v).T
    return mean, directions @ rotation


def signs(vectors: np.ndarray, models: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The bits of all codes side by side."""
    return np.concatenate([(vectors - mean) @ projection >= 0 for mean, projection in models], axis=1)


def unit_vectors(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1; dividing by the greatest component first keeps squares in range."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _met_before(difference: Column, table: Column, part: int) -> Column:
    """Whether two vectors also agree in an earlier table. Only the tables cut from
    the first codes are looked at, whose differing bits are given: they hold
    nearly all repeats, since vectors that agree often are almost equal."""
    earlier = F.lit(False)
    for k in range(BITS // part):
        own = F.shiftrightunsigned(difference, BITS - (k + 1) * part).bitwiseAND(F.lit((1 << part) - 1))
        earlier = earlier | ((table > k) & (own == 0))
    return earlier


def spanning_links(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, one row it is linked with, so that
    these links alone connect whatever all links connect. The first row of each
    connected group gets itself."""
    to, unseen = np.arange(len(near)), np.ones(len(near), bool)
    for first in range(len(near)):
        reached = [first] if unseen[first] else []
        unseen[first] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(near[at] & unseen)
            unseen[new], to[new] = False, at
            reached.extend(new.tolist())
    return to


def compare_block(block: pa.Table, similarity: float) -> pa.Table:
    """Compare all vectors of a block: node, a node linked with it and `others`, how
    many rows it is linked with that no other block counts. A pair counts in the
    first crowded part that it shares, and there in the block of its two halves."""
    node, half, copies = (block[c].to_numpy() for c in ("node", "half", "copies"))
    unit = block["unit"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    near = unit @ unit.T >= similarity
    np.fill_diagonal(near, False)
    to = node[spanning_links(near)]
    linked = near.any(axis=1)
    if block["lower"][0] != block["upper"][0]:
        near &= half[:, None] != half
    table = block["table"][0].as_py()
    shared = np.full((len(node), table + 1), -1, np.int64)   # crowded parts by table
    crowded = block["crowded"].combine_chunks()
    tables, parts = (crowded.flatten().field(i).to_numpy() for i in range(2))
    rows = np.repeat(np.arange(len(node)), crowded.value_lengths().to_numpy())
    earlier = tables < table
    shared[rows[earlier], tables[earlier]] = parts[earlier]
    for part in shared.T[:table]:
        near &= (part[:, None] != part) | (part < 0)
    return pa.table({"node": node[linked], "to": to[linked], "others": (near @ copies)[linked]})


def near_vectors(vectors: DataFrame, id_col: str, vector_col: str, similarity: float = SIMILARITY) -> DataFrame:
    """Links between vectors with a cosine of at least `similarity`.

    Returns one row per input row: id, n_links (other rows linked directly),
    component_id (the smallest id that links reach, itself included) and kept
    (whether it is that row). Vectors that are null, zero, or hold null or
    non-finite components link with nothing; so do rows without an id. Vectors
    of different lengths never link. Rows that repeat an id count as rows of
    their own. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    nodes = stored(sound.groupBy("vector").agg(F.min("id").alias("lead"), F.count("*").alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()))
    count = nodes.count()
    part, tables = tables_for(count, similarity)
    codes = -(-part * tables // BITS)
    # A stable share of the vectors, about SAMPLE of them.
    place = F.pmod(F.xxhash64("lead"), F.lit(1 << 30))
    sample = nodes.filter(place <= (1 << 30) * min(1.0, SAMPLE / max(1, count))).orderBy("lead", "vector").select(
        "vector").toPandas()["vector"]
    lengths = sample.map(len)
    learned = {}
    for length, found in lengths.value_counts().items():
        if found >= BITS:
            unit = unit_vectors(np.array(sample[lengths == length].tolist()))
            learned[length] = [learn_codes(unit, seed=seed) for seed in range(codes)]
    models = spark.sparkContext.broadcast(learned)

    def add_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == length))
                x = unit_vectors(own.column(1).flatten().to_numpy().reshape(-1, length))
                bits = signs(x, models.value.get(length) or [learn_codes(np.empty((0, length)), seed=s) for s in range(codes)])
                code = np.packbits(bits[:, :BITS], axis=1).view(">i8").ravel().astype(np.int64)
                parts = bits[:, :part * tables].reshape(len(x), tables, part) @ (1 << np.arange(part, dtype=np.int64))
                lists = lambda a: pa.ListArray.from_arrays(np.arange(0, a.size + 1, a.shape[1], dtype=np.int32), a.ravel())
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(2), pa.array(np.full(len(x), length, np.int32)), lists(x), pa.array(code),
                     lists(parts)], names=["node", "copies", "length", "unit", "code", "parts"])

    coded = stored(nodes.select("node", "vector", "copies").mapInArrow(
        add_parts, "node long, copies long, length int, unit array<double>, code long, parts array<long>"))
    table = coded.select("node", "code", "length", F.posexplode("parts").alias("table", "part"))
    meeting = ["length", "table", "part"]
    crowds = stored(table.groupBy(meeting).agg(F.count("*").alias("size")).filter(F.col("size") > CROWDED))
    crowded = stored(table.join(crowds, meeting).select("node", "table", "part", "size"))
    coded = coded.drop("parts", "code").join(
        crowded.groupBy("node").agg(F.collect_list(F.struct("table", "part")).alias("crowded")), "node", "left")
    halves = F.ceil(F.col("size") / BLOCK)
    blocks = crowded.join(coded, "node").withColumn("half", F.pmod(F.xxhash64("node"), halves)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), halves - 1))).withColumns(
        {"lower": F.least("half", "other"), "upper": F.greatest("half", "other")})
    in_crowds = stored(blocks.groupBy(*meeting, "lower", "upper").applyInArrow(
        lambda block: compare_block(block, similarity), "node long, to long, others long"))

    table = table.join(crowds, meeting, "left_anti")
    difference = F.col("code_a").bitwiseXOR(F.col("code_b"))
    candidates = table.select(F.col("node").alias("a"), F.col("code").alias("code_a"), *meeting).join(
        table.select(F.col("node").alias("b"), F.col("code").alias("code_b"), *meeting), meeting).filter(
        (F.col("a") < F.col("b")) & (F.bit_count(difference) <= FARTHEST)
        & ~_met_before(difference, F.col("table"), part)).select(
        "a", "b").distinct()
    cosine = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    side = lambda name: coded.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("unit", "copies", "crowded")])
    met_in_crowd = F.coalesce(F.arrays_overlap("crowded_a", "crowded_b"), F.lit(False))
    links = stored(candidates.join(side("a"), "a").join(side("b"), "b").filter(~met_in_crowd & (cosine >= similarity)).select(
        "a", "b", "copies_a", "copies_b"))
    linked = links.select(F.col("a").alias("node"), F.col("copies_b").alias("n")).unionByName(
        links.select(F.col("b").alias("node"), F.col("copies_a").alias("n"))).unionByName(
        in_crowds.select("node", F.col("others").alias("n"))).groupBy("node").agg(F.sum("n").alias("others"))
    connected = components(links.select("a", "b").unionByName(in_crowds.select(F.col("node").alias("a"), F.col("to").alias("b"))))
    grouped = nodes.join(linked, "node", "left").join(connected.toDF("node", "of"), "node", "left").withColumn(
        "of", F.coalesce("of", "node"))
    leaders = grouped.groupBy("of").agg(F.min("lead").alias("component"))
    groups = grouped.join(leaders, "of").select(
        "vector", "component", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return rows.join(groups, (rows["vector"] == groups["vector"]) & rows["id"].isNotNull(), "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"))
