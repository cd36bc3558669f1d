"""Fill-in-middle documents through a piece table.

A model learns to fill gaps from documents whose middle is moved to the end.
Nothing is copied on the way: a document is a list of pieces, each a stretch of
a buffer that never changes, either the text or the sentinels. Cutting splits a
piece, a form is a permutation of the parts with a sentinel before each, and
the inverse permutation restores the document. Digests are taken piece by piece.

Cuts fall between units: a run of the letters A to Z in either case, or any
other single character.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAIN = "plain"
SENTINELS = (b"<P>", b"<S>", b"<M>")   # before the prefix, the suffix and the middle
PREFIX, SUFFIX, MIDDLE = range(3)
# The parts in the order in which each form writes them.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

Piece = tuple[memoryview, int, int]    # buffer, start, end

_LETTER = np.zeros(256, bool)
_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True
_MARKS = memoryview(b"".join(SENTINELS))


def sentinel(part: int) -> Piece:
    return _MARKS, 3 * part, 3 * part + 3


def cut(piece: Piece, *places: int) -> list[Piece]:
    """The piece split at ascending byte distances from its start; pieces may be empty."""
    buffer, start, end = piece
    edges = (start, *(start + p for p in places), end)
    return [(buffer, a, b) for a, b in itertools.pairwise(edges)]


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, suffix and middle in the order of `form`, each after its sentinel."""
    return [piece for part in FORMS[form] for piece in (sentinel(part), parts[part])]


def restored(whole: Piece, form: str) -> list[Piece]:
    """The pieces of the original document within an arranged one. Sentinels
    occur nowhere else, since texts that hold one stay plain."""
    if form == PLAIN:
        return [whole]
    buffer, start, end = whole
    text = bytes(buffer[start:end])
    places = [text.index(SENTINELS[part]) for part in FORMS[form]]
    found = dict(zip(FORMS[form], cut(whole, *places)[1:]))
    return [(buffer, found[part][1] + 3, found[part][2]) for part in (PREFIX, MIDDLE, SUFFIX)]


def joined(pieces: Iterable[Piece]) -> bytes:
    return b"".join(buffer[start:end] for buffer, start, end in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the pieces one after another."""
    state = hashlib.sha256()
    for buffer, start, end in pieces:
        state.update(buffer[start:end])
    return state.hexdigest()


def text_pieces(texts: pa.StringArray) -> list[Piece]:
    """Every text of a column as one piece of the column's own buffer; nulls are empty."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).tolist()
    data = memoryview(texts.buffers()[2] or b"")
    return [(data, a, b) for a, b in itertools.pairwise(ends)]


def _draws(key: Column, seed: int) -> Column:
    """Four whole numbers below 2**32 from the seed and the key as text."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(name, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def fill_in_middle(docs: DataFrame, id_col: str, text_col: str, *, seed: int = 1, changed_pct: int = 90,
                   spm_pct: int = 20) -> DataFrame:
    """Move the middle of `changed_pct` percent of the documents to their end.

    Returns one row per input row: id, n (units), form (`plain`, `psm` or
    `spm`, the last for `spm_pct` percent of the changed ones), prefix_chars and
    middle_chars (null for plain ones), output (the new text) and output_sha256.

    Cuts and forms depend on the seed and the id alone, so repeated ids are cut
    alike and null ids count as one more id. Null texts count as empty; empty
    texts and those that hold a sentinel stay plain. An empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), _draws(F.col(id_col), seed).alias("draws"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"]]).add("n", "long").add("form", "string").add(
        "prefix_chars", "long").add("middle_chars", "long").add("output", "string").add("output_sha256", "string")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch.column(1).flatten().to_numpy().reshape(-1, 4).tolist()
            made = [_fill(piece, *h, changed_pct, spm_pct) for piece, h in zip(text_pieces(batch.column(2)), draws)]
            n, form, before, middle, output, sha = zip(*made) if made else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(before, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string()),
                 pa.array(sha, pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _fill(whole: Piece, h1: int, h2: int, h3: int, h4: int, changed_pct: int, spm_pct: int) -> tuple:
    buffer, start, end = whole
    data = np.frombuffer(buffer, np.uint8, end - start, start) if end > start else np.empty(0, np.uint8)
    character = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    unit = character.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    n = int(np.count_nonzero(unit))
    text = data.tobytes()
    if h3 % 100 >= changed_pct or not n or any(s in text for s in SENTINELS):
        return n, PLAIN, None, None, text, digest([whole])
    units = np.append(np.flatnonzero(unit), len(data))
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    first, second = int(units[first]), int(units[second])
    prefix, middle, suffix = cut(whole, first, second)
    form = "spm" if h4 % 100 < spm_pct else "psm"
    pieces = arrange((prefix, suffix, middle), form)
    return (n, form, int(np.count_nonzero(character[:first])), int(np.count_nonzero(character[first:second])),
            joined(pieces), digest(pieces))


def restore(filled: DataFrame, output_col: str = "output", form_col: str = "form", *,
            keep_texts: bool = True) -> DataFrame:
    """The original texts from the new ones and their forms.

    Adds restored_sha256 and, with `keep_texts`, restored; without it the new
    texts are left out as well. Other columns stay. A null text counts as empty.
    """
    others = [c for c in filled.columns if c not in (output_col, form_col, "restored", "restored_sha256")]
    rows = filled.select(*others, form_col, F.coalesce(F.col(output_col), F.lit("")).alias(output_col))
    kept = [*others, form_col, *[output_col] * keep_texts]
    schema = T.StructType([rows.schema[c] for c in kept])
    schema = (schema.add("restored", "string") if keep_texts else schema).add("restored_sha256", "string")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column(len(others)).to_pylist()
            found = [restored(p, form) for p, form in zip(text_pieces(batch.column(len(others) + 1)), forms)]
            texts = [pa.array([joined(p) for p in found], pa.binary()).cast(pa.string())] if keep_texts else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], *texts, pa.array([digest(p) for p in found], pa.string())],
                names=schema.names)

    return rows.mapInArrow(run, schema)
