"""Compress vectors to a few bytes: one codebook per part, learned over integers.

Components become whole numbers, and every vector is cut into four parts. A
part is stored as the number of the nearest entry of its codebook. To find it,
each dimension gets a dictionary of the distinct values that occur in it and a
table of their squared differences to all entries; the distance of a part to all
entries is then gathered from the tables and added up, dimension by dimension.
All sums are of whole numbers, so codes do not depend on the order of rows.

Codebooks are learned in rounds. Each task sums the vectors nearest to each
entry, and the driver receives one row per entry and position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.llm.stored import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
SLICE = 256          # vectors whose distances are added up at a time; they stay in a core's cache


def whole_numbers(vector: Column, length: int) -> Column:
    """floor(SCALE x) of every component x. What lies beyond the greatest value
    whose squared distances fit in 64 bits counts as that value: 131,072 for
    vectors of 64 components."""
    most = float(int((2 ** 62 / max(length, 1)) ** 0.5) // 2)
    return F.transform(vector, lambda x: F.floor(F.least(F.greatest(x * float(SCALE), F.lit(-most)), F.lit(most))))


def cut(vectors: np.ndarray) -> list[np.ndarray]:
    """Consecutive parts of equal length; if the length isn't divisible, the first are longer by one."""
    return np.array_split(vectors, PARTS, axis=1)


def nearest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row, the first of equals, and its squared distance."""
    # Differences are at most twice the greatest value; small ones add up in 32 bits.
    reach = 2 * int(max(np.abs(part).max(initial=0), np.abs(entries).max(initial=0))) + 1
    kind = np.int32 if reach ** 2 * max(part.shape[1], 1) < 2 ** 31 else np.int64
    lookups = []
    for values, entry in zip(part.T, entries.T):
        known, code = np.unique(values, return_inverse=True)
        lookups.append((((known[:, None] - entry) ** 2).astype(kind), code))
    best, least = np.empty(len(part), np.int64), np.empty(len(part), np.int64)
    for at in range(0, len(part), SLICE):
        total = np.zeros((min(SLICE, len(part) - at), len(entries)), kind)
        for table, code in lookups:
            total += table[code[at:at + SLICE]]
        own = total.argmin(axis=1)
        best[at:at + SLICE], least[at:at + SLICE] = own, total[np.arange(len(own)), own]
    return best, least


def _matrix(column: pa.ListArray, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), length)


def _learn_round(rows: DataFrame, codebooks: list[np.ndarray], length: int) -> list[np.ndarray]:
    """Every entry moved to the mean, rounded down, of the parts nearest to it."""
    books = rows.sparkSession.sparkContext.broadcast(codebooks)

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books.value]   # last: how many
        for batch in batches:
            for found, part, book in zip(total, cut(_matrix(batch.column(0), length)), books.value):
                if len(part):
                    best, _ = nearest(part, book)
                    order = np.argsort(best, kind="stable")
                    entry, starts = np.unique(best[order], return_index=True)
                    counted = np.column_stack([part, np.ones(len(part), np.int64)])
                    found[entry] += np.add.reduceat(counted[order], starts)
        for number, found in enumerate(total):
            entry, place = np.nonzero(found[:, -1:] * np.ones(found.shape[1], bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), number)), pa.array(entry), pa.array(place), pa.array(found[entry, place])],
                names=["part", "entry", "place", "total"])

    moved = [book.copy() for book in codebooks]
    found = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in codebooks]
    # At most one row per entry and position comes to the driver.
    for r in rows.select("whole").mapInArrow(sums, "part long, entry long, place long, total long").groupBy(
            "part", "entry", "place").agg(F.sum("total").alias("total")).toLocalIterator():
        found[r["part"]][r["entry"], r["place"]] = r["total"]
    for book, total in zip(moved, found):
        used = total[:, -1] > 0
        book[used] = total[used, :-1] // total[used, -1:]
    return moved


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, with commas between them."""
    return hashlib.sha256(",".join(str(v) for book in codebooks for v in book.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str, vector_col: str, label_col: str | None = None) -> DataFrame:
    """Codes of all vectors: id, label (if asked for), code (the entry of each
    part, two hexadecimal digits each), error (squared distance in units of
    1/1024) and codebooks_sha256.

    Codebooks start as the vectors of the 256 smallest ids and are learned in
    four rounds from all vectors. Rows whose vector is null, or holds null or
    non-finite components, are left out. Vectors of another length than the one
    with the smallest id have no code. Repeated ids count as rows of their own;
    null ids come last. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    labels = [F.col(label_col).alias("label")] if label_col else []
    sound = vectors.select(F.col(id_col).alias("id"), *labels, F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    first = sound.orderBy(F.col("id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    length = first[0] if first else 0
    rows = stored(sound.select("id", *["label" for _ in labels], F.when(
        F.size("vector") == length, whole_numbers(F.col("vector"), length)).alias("whole")))
    alike = rows.filter("whole is not null")
    start = [r["whole"] for r in alike.orderBy(F.col("id").asc_nulls_last(), "whole").limit(ENTRIES).collect()]
    codebooks = cut(np.array(start, np.int64).reshape(len(start), length))
    for _ in range(ROUNDS if start else 0):
        codebooks = _learn_round(alike, codebooks, length)
    books = spark.sparkContext.broadcast(codebooks)
    kept = rows.columns[:-1]
    schema = T.StructType([rows.schema[c] for c in kept]).add("code", "string").add("error", "long")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(len(kept)).is_valid()
            whole = _matrix(batch.column(len(kept)).filter(coded), length)
            found = [nearest(part, book) for part, book in zip(cut(whole), books.value)]
            digits = np.column_stack([best for best, _ in found]).astype(np.uint8).tobytes().hex()
            codes = np.full(len(batch), None, object)
            codes[coded.to_numpy(zero_copy_only=False)] = [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            errors = np.zeros(len(batch), np.int64)
            errors[coded.to_numpy(zero_copy_only=False)] = sum(least for _, least in found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(codes, pa.string()),
                 pa.array(errors, mask=~coded.to_numpy(zero_copy_only=False))], names=schema.names)

    named = rows.mapInArrow(encode, schema).withColumn("codebooks_sha256", F.lit(codebook_digest(codebooks)))
    return named.withColumnsRenamed({"id": id_col} | ({"label": label_col} if label_col else {}))


def error_by_label(coded: DataFrame, label_col: str) -> DataFrame:
    """`coded` with label_error, the error summed over all rows of its label;
    rows without a label count together. A sum beyond 64 bits is null."""
    coded = stored(coded)
    sums = coded.groupBy(F.col(label_col).alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col(label_col).eqNullSafe(F.col("of_label")), "left").drop("of_label")
