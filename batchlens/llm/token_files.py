"""Token ids as flat binary files that readers can memory-map.

A token folder holds, for every part k in ascending id order:

* `k.tokens`   ids of all its documents one after another, little-endian
               unsigned integers, 16 bits wide if the vocabulary fits, else 32;
* `k.offsets`  where each document starts in the part, and last the part's
               length: 64-bit unsigned, in ids;
* `k.ids`      the documents' keys, 64-bit signed (`NO_KEY` for null);

and `index.json`: the id width and every part's base, the number of ids in all
parts before it. A document's position in the whole corpus is base + offset.

Parts are written in parallel. The bases are prefix sums over the parts'
lengths, so no task needs to know what the others wrote. A task writes under a
name of its own and renames at the end: one that is lost or run twice leaves
the same file.
"""

from __future__ import annotations

import itertools
import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.word_encoder import word_encoder
from batchlens.llm.words import record_batch, utf8

NO_KEY = -(2 ** 63)
SLICE = 1 << 20   # ids that a reader takes into memory at a time


def mounted_path(folder: str) -> str:
    """The folder as a path of the file system that all executors share;
    memory-mapped files cannot lie in an object store."""
    scheme, colon, rest = folder.partition(":")
    if not colon:
        return folder
    if scheme != "file":
        raise ValueError(f"token files need a mounted folder that all executors share, not {folder}")
    return "/" + rest.lstrip("/")


def new_folder(root: str) -> str:
    """An unused folder name under `root`."""
    return f"{root}/tokens-{uuid.uuid4().hex}"


def _replace(path: str, write) -> None:
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as file:
        write(file)
    os.replace(own, path)


def write_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int,
                 folder: str) -> None:
    """Encode every text, append `end_id` to each and write a token folder in
    ascending id order.

    The id column must be a whole number. Null texts count as empty and null
    ids come first. Rows that repeat an id lie together, by text. An empty
    table gives a folder whose parts hold nothing. `folder` must be new.
    """
    folder = mounted_path(folder)
    os.makedirs(folder)
    vocabulary = word_encoder(tokenizer_path).tokenizer.get_vocab_size(with_added_tokens=True)
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    schema = pa.schema([("part", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), word_encoder(tokenizer_path)
        end = np.array([end_id], f"<u{width}").tobytes()
        lengths, keys = [0], []

        def tokens(file) -> None:
            for batch in batches:
                keys.append(batch.column(0).cast(pa.int64()).fill_null(NO_KEY).to_numpy())
                for text in utf8(batch.column(1)):
                    ids = np.frombuffer(encoder.encode(text), "<u4")
                    file.write(ids.astype(f"<u{width}", copy=False))
                    file.write(end)
                    lengths.append(len(ids) + 1)

        _replace(f"{folder}/{part}.tokens", tokens)
        offsets = np.cumsum(lengths, dtype="<u8")
        _replace(f"{folder}/{part}.offsets", lambda file: file.write(offsets))
        _replace(f"{folder}/{part}.ids",
                 lambda file: file.write(np.concatenate([np.empty(0, "<i8"), *keys]).astype("<i8")))
        yield record_batch(schema, [part], [int(offsets[-1])])

    parts = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .repartitionByRange("id").sortWithinPartitions("id", "text")
             .mapInArrow(write, "part long, length long").collect())   # two numbers a task
    parts.sort()
    bases = [0, *itertools.accumulate(p["length"] for p in parts)]
    index = {"width": width, "parts": [p["part"] for p in parts], "bases": bases}
    _replace(f"{folder}/index.json", lambda file: file.write(json.dumps(index).encode()))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a token folder: id, start (ids of all documents
    before it), n_tokens, ids_crc32 (CRC-32 of the ids as little-endian
    unsigned 32-bit integers). Files are memory-mapped, so a task holds one
    slice of ids at a time."""
    folder = mounted_path(folder)
    with open(f"{folder}/index.json") as file:
        index = json.load(file)
    width = index["width"]
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def mapped(path: str, kind: str) -> np.ndarray:
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, base in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            tokens = mapped(f"{folder}/{part}.tokens", f"<u{width}")
            offsets = mapped(f"{folder}/{part}.offsets", "<u8").astype("int64")
            keys = mapped(f"{folder}/{part}.ids", "<i8")
            checks = []
            for start, end in itertools.pairwise(offsets.tolist()):
                check = 0
                for at in range(start, end, SLICE):
                    check = zlib.crc32(tokens[at:min(end, at + SLICE)].astype("<u4"), check)
                checks.append(check)
            yield record_batch(schema, pa.array(keys, mask=keys == NO_KEY), base + offsets[:-1],
                               np.diff(offsets), checks)

    parts = spark.createDataFrame(list(zip(index["parts"], index["bases"])), "part long, base long")
    return parts.repartition(max(1, len(index["parts"])), "part").mapInArrow(
        read, "id long, start long, n_tokens long, ids_crc32 long")
