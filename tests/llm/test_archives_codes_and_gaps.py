"""Web archives, vector codes and fill-in-middle documents against plain versions.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import random
import re
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from batchlens.llm import fill_in_middle, jobs, vector_codes, warc

# --- fill-in-middle ---------------------------------------------------------

TEXTS = [None, "", "a", "one two  three", "naïve café 漢字 🙂", "has <P> inside", "ends <", "P> starts", "\n\r\n\x00",
         "word " * 20_000, "x" * 50_000, *["same text of some words"] * 3]


def by_hand(key, text):
    """The new text, its form and the lengths of prefix and middle."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    name = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(name[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_filled_documents_match_string_cutting_and_come_back(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS * 12)] + [(None, "no id at all", "x", "y"), (5, "repeated id", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, id string").repartition(3)
    filled = fill_in_middle.fill_in_middle(docs, "doc_id", "text")
    got = sorted(map(tuple, filled.drop("output_sha256").collect()), key=repr)
    assert got == sorted(((i, *by_hand(i, t or "")) for i, t, _, _ in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = fill_in_middle.restore(filled).collect()
    assert sorted((r.restored, str(r.doc_id)) for r in back) == sorted((t or "", str(i)) for i, t, _, _ in rows)
    for r in back:
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(r.restored.encode()).hexdigest()
    assert fill_in_middle.restore(fill_in_middle.fill_in_middle(docs.limit(0), "doc_id", "text")).count() == 0


def test_pieces_are_never_copied():
    whole = (memoryview(b"..abcdef.."), 2, 8)
    prefix, middle, suffix = fill_in_middle.cut(whole, 1, 4)
    pieces = fill_in_middle.arrange((prefix, suffix, middle), "spm")
    assert fill_in_middle.joined(pieces) == b"<S>ef<P>a<M>bcd"
    assert all(p[0] is whole[0] for p in pieces[1::2])


# --- vector codes -----------------------------------------------------------

def plain_codes(vectors, entries=256):
    """Codes, errors and codebooks with all distances computed at once."""
    whole = np.floor(1024 * np.array(vectors, float)).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.array_split(whole, 4, axis=1):
        book = part[:entries].copy()
        for rounds_left in range(4, -1, -1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            best = distance.argmin(axis=1)
            for e in set(best.tolist()) if rounds_left else ():
                book[e] = part[best == e].sum(axis=0) // (best == e).sum()
        codes.append(best)
        errors = errors + distance.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors.tolist(), books


@pytest.mark.parametrize("count,length", [(700, 16), (300, 10), (5, 8)])
def test_codes_match_plain_distances(spark, count, length):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(count, length)), 2)   # many ties
    vectors[3] = vectors[0]
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(9001, None, 1, "x"), (9002, [None] * length, 1, "x"), (9003, [float("nan")] * length, 1, "x"),
           (9004, [float("inf")] + [0.0] * (length - 1), 1, "x"), (9005, [1.0], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code string")
    coded = vector_codes.error_by_label(vector_codes.compress(table.repartition(5), "vec_id", "embedding", "label"), "label")
    got = {r.vec_id: r for r in coded.collect()}
    codes, errors, books = plain_codes(vectors)
    assert len(got) == count + 1 and got[9005].code is None and got[9005].error is None
    assert [(got[i].code, got[i].error) for i in range(count)] == list(zip(codes, errors))
    for label in (None, 1, 2):
        assert {r.label_error for r in got.values() if r.label == label} == {sum(e for i, e in enumerate(errors) if (i % 3 or None) == label)}
    assert got[0].codebooks_sha256 == vector_codes.codebook_digest(books)


def test_codes_of_extreme_and_missing_vectors(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300, 1e-300, 5.0]), (1, [0.0] * 4), (None, [0.0] * 4)],
                                  "vec_id long, embedding array<double>")
    got = vector_codes.compress(table, "vec_id", "embedding").collect()
    assert len(got) == 3 and all(r.error == 0 for r in got)
    assert vector_codes.compress(table.limit(0), "vec_id", "embedding").count() == 0


# --- web archives -----------------------------------------------------------

def html(rng, size):
    return "".join(rng.choices("<p>äb c\r\n漢", k=size))


def test_archived_pages_come_back(spark, scratch):
    rng = random.Random(3)
    long, short = html(rng, 1500), "<p>short</p>"
    pages = [(i, f"https://example.com/{i}", html(rng, rng.choice([0, 10, 3000]))) for i in range(40)]
    pages += [(i, "https://example.com/copy", long) for i in (50, 70, 60)] + [(i, None, short) for i in (80, 81)]
    pages += [(90, "https://example.com/a b\r\nWARC-Type: x", None), (91, "", "WARC/1.1\r\n\r\n" * 200), (None, "", long)]
    data = f"{scratch}/web-{uuid.uuid4().hex}"
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4).write.parquet(f"{data}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, data).collect()}
    assert len(got) == len(pages)
    for key, _, text in pages:
        payload = (text or "").encode()
        first = 70 if text == long and key != 70 else None
        assert got[key] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if first else "response", first)


def test_filters_and_options_reach_the_reader(spark, scratch):
    pages = spark.createDataFrame([(i, f"https://{'ab'[i % 2]}.example/{i}", "<p>" + "y" * 2000) for i in range(6)],
                                  "page_id long, url string, html string")
    folder = f"{scratch}/filtered-{uuid.uuid4().hex}"
    warc.write_archives(warc.archive_records(pages, "page_id", "url", "html"), folder)
    records = warc.read_archives(spark, folder)
    found = records.filter((F.col("record_type") == "revisit") & F.col("target_uri").startswith("https://a."))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert ") Filter" not in plan and "- Filter" not in plan   # the source decides both conditions
    assert {r.record_id for r in found.collect()} == {f"urn:page:{i}" for i in (0, 2, 4)}
    assert records.filter("record_type = 'response'").select("payload").first()[0] == b"<p>" + b"y" * 2000
    unread = warc.read_archives(spark, folder, payloads=False).filter("record_type = 'response'").first()
    assert unread.payload is None and unread.payload_bytes == 2003
    assert records.filter("record_id in ('urn:page:1', 'urn:page:9') and payload_bytes > 5").count() == 1


@pytest.mark.parametrize("packed", ["no", "one member a record", "with stated lengths"])
def test_records_of_other_writers(packed):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 200000\r\n\r\n" + b"i" * 200_000 + b"\r\n\r\n"
    answer = b"HTTP/1.1 404 Not Found\r\nServer: x\r\n\r\n" + b"gone\r\n\r\n" * 30_000
    page = (b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x:2>\r\nContent-Type: application/http;msgtype=response\r\n"
            b"Content-Length: %d\r\n\r\n" % len(answer)) + answer + b"\r\n\r\n"
    pack = {"no": bytes, "one member a record": gzip.compress, "with stated lengths": warc.gzip_member}[packed]
    file = b"".join(map(pack, [info, page, info, page]))
    every = list(warc.read_records(pa.PythonFile(io.BytesIO(file), "r"), lambda h: True, True))
    assert [r[1] for r in every] == ["urn:x:1", "urn:x:2"] * 2 and every[0][-1] == b"i" * 200_000
    pages = list(warc.read_records(pa.PythonFile(io.BytesIO(file), "r"), lambda h: h["warc-type"] == "response", True))
    assert pages == every[1::2] and pages[0][-1] == b"gone\r\n\r\n" * 30_000 and pages[0][6] == 240_000


def test_unfinished_archives_are_not_read(spark, scratch):
    pages = spark.createDataFrame([(1, "https://a.example", "x")], "page_id long, url string, html string")
    folder = f"{scratch}/lost-{uuid.uuid4().hex}"
    warc.write_archives(warc.archive_records(pages, "page_id", "url", "html"), folder)
    with open(f"{folder}/{warc.UNFINISHED}lost", "wb") as file:
        file.write(b"half a record")
    assert warc.read_archives(spark, folder).count() == 1
    empty = f"{scratch}/empty-{uuid.uuid4().hex}"
    warc.write_archives(warc.archive_records(pages.limit(0), "page_id", "url", "html"), empty)
    assert warc.read_archives(spark, empty).count() == 0
