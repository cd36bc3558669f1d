"""Near-duplicate texts: DartMinHash signatures, a banded join and exact checks.

A text is the set of its five-word shingles. Texts are linked if the Jaccard
similarity of their sets is at least 0.8, and a class is what links connect.

1. One pass over the texts gives each a signature of 125 coordinates in 25
   bands. Texts with a similarity of 0.8 share a band with a probability of
   0.99995.
2. Texts with equal sets count once from here on, so exact copies cost nothing.
3. Texts that share a band are not compared pair by pair. In each band's group
   everybody is compared with the two most central members (those that share
   most bands with others) of different classes, and classes are joined. This
   repeats until a round joins none. A group of m texts costs about 2m exact
   comparisons a round, however large it is.
4. Two similar texts may both differ from the central members of their groups.
   Where a group still holds several classes, the texts that share one of their
   rarest shingles are compared too, which similar texts always do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.components import components
from batchlens.llm.stored import stored
from batchlens.llm.words import small_batches, utf8

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES_PER_BAND = 5
BANDS = 25
COORDINATES = BANDS * COORDINATES_PER_BAND
PARITY_LONGS = 16   # of 64 bits each

_PRIME = np.uint64(0x9E3779B97F4A7C15)
# Cumulative Poisson(1) probabilities; more than 15 darts in a cell is rarer than 1e-14.
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the MurmurHash3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to below 1."""
    return (x >> np.uint64(11)) * 2.0 ** -53


class Powers:
    """Powers of an odd number and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << n.bit_length()
            inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
            self.up, self.down = (np.concatenate([np.ones(1, np.uint64), np.full(size - 1, p)]).cumprod(dtype=np.uint64)
                                  for p in (_PRIME, inverse))
        return self.up[:n], self.down[:n]


_POWERS = Powers()


def shingles(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every run of `words` words; a shorter
    text is one run, a text without words has none."""
    data = np.frombuffer(b" ".join(text.split()), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    up, down = _POWERS.first(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[:-1], dtype=np.uint64)])
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(data)]])
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    return np.unique(mix64((sums[ends] - sums[starts]) * down[starts]))


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, n: int,
                    coordinates: int = COORDINATES) -> np.ndarray:
    """DartMinHash signatures of n weighted sets, one row each.

    Element i belongs to set `owners[i]` with weight `weights[i]` > 0. Every
    element owns a region of the plane, its weight wide and endless in rank,
    into which darts fall at a rate of one per unit of area; where they fall
    depends on the element's hash alone. Each dart carries a coordinate, and
    the dart of lowest rank in a coordinate is the set's value there. Two sets
    agree in a coordinate with the probability of their weighted Jaccard
    similarity. Looking at ranks up to k (ln k + 3) / total weight almost
    always fills all k coordinates, so a set costs its size plus k log k
    instead of size x k; sets with an empty coordinate look twice as far.
    """
    out = np.zeros((n, coordinates), np.uint64)
    total = np.bincount(owners, weights, n)
    todo = total > 0
    limit = coordinates * (np.log(coordinates) + 3) / np.where(todo, total, 1.0)
    while todo.any():
        mine = todo[owners]
        e, w, o = elements[mine], weights[mine], owners[mine]
        # Unit cells that cover the region: strips of weight x steps of rank.
        strips, steps = np.ceil(w).astype(np.int64), np.ceil(limit[o]).astype(np.int64)
        cells = strips * steps
        at = np.repeat(np.arange(len(e)), cells)
        cell = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
        strip, step = cell // steps[at], cell % steps[at]
        seed = mix64(e[at] + mix64((strip.astype(np.uint64) << np.uint64(32)) + step.astype(np.uint64)))
        darts = np.searchsorted(_POISSON, unit(seed))
        which = np.repeat(np.arange(len(at)), darts)
        number = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix64(seed[which] + (number + 1).astype(np.uint64) * _PRIME)
        rank = step[which] + unit(dart)
        owner = o[at[which]]
        inside = rank <= limit[owner]
        if (w != np.ceil(w)).any():
            inside &= strip[which] + unit(mix64(dart + _PRIME)) < w[at[which]]
        dart, rank, owner = dart[inside], rank[inside], owner[inside]
        place = owner * coordinates + (mix64(dart ^ _PRIME) % np.uint64(coordinates)).astype(np.int64)
        latest_first = np.argsort(-rank)
        values = np.zeros(n * coordinates, np.uint64)
        values[place[latest_first]] = dart[latest_first]   # the earliest dart is written last
        full = (values.reshape(n, coordinates) != 0).all(axis=1) & todo
        out[full] = values.reshape(n, coordinates)[full]
        todo &= ~full
        limit = limit * 2
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band: equal where all of its coordinates are."""
    bands = signatures.reshape(len(signatures), BANDS, COORDINATES_PER_BAND)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for k in range(COORDINATES_PER_BAND):
        key = mix64(key * _PRIME + bands[:, :, k])
    return key.view(np.int64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in small_batches(batch, 1):
            sets = [shingles(t) for t in utf8(rows.column(1))]
            sizes = np.array([len(s) for s in sets])
            elements = np.concatenate(sets)
            signatures = dart_signatures(elements, np.ones(len(elements)), np.repeat(np.arange(len(sets)), sizes), len(sets))
            keys = band_keys(signatures)
            shapes = [int(np.bitwise_xor.reduce(mix64(s + _PRIME)).view(np.int64)) if len(s) else 0 for s in sets]
            bands = [k if n else [] for k, n in zip(keys, sizes)]
            short = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype("int32"),
                                             pa.array(elements.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(shapes, pa.int64()), pa.array(bands, pa.list_(pa.int64())), short],
                names=["id", "shape", "bands", "shingles"])


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) pairs whose sets reach the similarity, compared exactly."""
    of_a = sets.select(F.col("shape").alias("a"), F.col("shingles").alias("set_a"))
    of_b = sets.select(F.col("shape").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(of_a, "a").join(of_b, "b").filter(
        common >= similarity * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _parity(shingles: str) -> Column:
    """Whether an odd number of shingles falls on each of 1,024 places."""
    place = lambda x: F.pmod(x, F.lit(64 * PARITY_LONGS))
    longs = F.array(*[F.lit(0).cast("long")] * PARITY_LONGS)
    bits = lambda k: F.aggregate(
        F.filter(shingles, lambda x: F.floor(place(x) / 64) == k), F.lit(0).cast("long"),
        lambda bits, x: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(x, F.lit(64)))))
    return F.transform(longs, lambda _, k: bits(k))


def _links_past_centres(member: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between classes that share a band, found without central members.

    Sets with a similarity of s have at least a share s of either set in common.
    So in any one order of all shingles they share one of their first (1 - s) n + 1.
    Rare shingles come first in the order, which keeps the groups small. Texts of
    a shingle's largest class are compared with the others, not with each other.
    Where the parities of two sets differ, some shingle is in one set alone, so
    too many differences rule a pair out before its sets are fetched.
    """
    classes = member.groupBy("band", "class").agg(F.count("*").alias("n"))
    unsettled = classes.groupBy("band").agg((F.sum("n") - F.max("n")).alias("others")).filter("others > 1")
    texts = stored(member.join(unsettled, "band").select("shape", "class", "size").distinct().join(
        sets.select("shape", "shingles"), "shape"))
    words = texts.select("shape", "class", "size", F.explode("shingles").alias("shingle"))
    uses = words.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    # Shingles of one text alone lead the order; they take their places without being listed.
    places = F.floor((1 - similarity) * F.col("size") + 1e-6).cast("int") + 1 - F.col("size") + F.size("common")
    rare = stored(words.join(uses, "shingle").groupBy("shape", "class", "size").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("common")).select(
        "shape", "class", "size", F.explode(F.slice("common", F.lit(1), F.greatest(places, F.lit(0)))["shingle"]).alias("shingle")))
    largest = rare.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "class"))["class"].alias("largest"), F.count("*").alias("classes")).filter("classes > 1")
    parities = texts.select("shape", _parity("shingles").alias("parity"))
    shared = rare.join(largest.drop("classes"), "shingle").join(parities, "shape")
    one, other = shared.filter("class <> largest").alias("one"), shared.alias("other")
    differences = " + ".join(f"bit_count(one.parity[{k}] ^ other.parity[{k}])" for k in range(PARITY_LONGS))
    pairs = one.join(other, F.expr(
        "one.shingle = other.shingle and one.class <> other.class and "
        f"least(one.size, other.size) >= {similarity} * greatest(one.size, other.size) and "
        f"{differences} <= {(1 - similarity) / (1 + similarity)} * (one.size + other.size) + 1e-6")).select(
        F.expr("least(one.shape, other.shape)").alias("a"), F.expr("greatest(one.shape, other.shape)").alias("b")).distinct()
    return stored(_similar(pairs, sets, similarity))


def near_copies(docs: DataFrame, id_col: str, text_col: str, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts.

    Returns one row per input row: id, class_id (the smallest id of its class),
    class_size and kept (whether it is that row). A text of fewer than five
    words is one shingle of all its words. Texts without words, null ones
    included, are one class. Repeated rows count each and share their flags; a
    null id never leads a class that has another. An empty table gives an empty
    result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(rows.mapInArrow(
        _sketch, f"id {dict(rows.dtypes)['id']}, shape long, bands array<long>, shingles array<int>"))

    banded = sketches.select("shape", F.size("shingles").alias("size"), F.explode("bands").alias("band")).distinct()
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    banded = stored(banded.join(shared, "band"))
    centrality = banded.groupBy("shape").agg(F.sum("members").alias("centrality"))
    sets = stored(sketches.select("shape", "shingles").join(centrality, "shape").dropDuplicates(["shape"]))
    banded = stored(banded.join(sets.select("shape", "centrality"), "shape"))

    links, classes = None, None
    while True:
        member = banded.withColumn("class", F.col("shape")) if classes is None else banded.join(
            classes.toDF("shape", "of"), "shape", "left").withColumn("class", F.coalesce("of", "shape")).drop("of")
        centre = F.max(F.struct("centrality", "shape", "class", "size"))
        apart = member.join(member.groupBy("band").agg(centre.alias("first")), "band").filter("class <> first.class")
        second = apart.groupBy("band").agg(centre.alias("second"))
        pairs = apart.select("shape", "size", F.col("first").alias("hub")).unionByName(
            member.join(second, "band").filter("class <> second.class").select(
                "shape", "size", F.col("second").alias("hub")))
        pairs = pairs.filter(F.least("size", "hub.size") >= similarity * F.greatest("size", "hub.size")).select(
            F.least("shape", "hub.shape").alias("a"), F.greatest("shape", "hub.shape").alias("b")).distinct()
        found = stored(_similar(pairs, sets, similarity))
        settled = found.isEmpty()
        if settled:
            found = _links_past_centres(member, sets, similarity)
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            classes = components(links)
        if settled:
            break

    labelled = sketches.select("id", "shape")
    labelled = labelled.withColumn("class", F.col("shape")) if classes is None else labelled.join(
        classes.toDF("shape", "of"), "shape", "left").withColumn("class", F.coalesce("of", "shape"))
    leaders = labelled.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return labelled.join(leaders, "class").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept"))
