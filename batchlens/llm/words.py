"""Words and stable keys, shared by the text operators.

A word is a maximal run of characters other than the space and the ASCII
controls tab to carriage return. Inside Python tasks texts travel as UTF-8
bytes, whose `split()` cuts at exactly those characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(key: Column, folds: int) -> Column:
    """A stable fold number 0..folds-1 from the CRC-32 of the key as text; a
    null key counts as the empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, nulls as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
              for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def small_batches(batch: pa.RecordBatch, text_column: int, most_rows: int = 256,
                  most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most so many rows and, unless one text alone has more, bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy()
    start, held = 0, 0
    for at, size in enumerate(sizes.tolist()):
        if at > start and (at - start == most_rows or held + size > most_bytes):
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)
