"""Web archives (WARC files) as a Spark data source, and pages written to them.

The source plans one partition per group of files. It reads the headers of a
record first. Filters on record type, record id, target address, date, digest
and referred record are decided by these headers alone, and the payload of a
record that they reject, or that nobody wants, is skipped unread. Files are
plain or hold one gzip member per record; the members written here state their
compressed length, so that even those are skipped without being unpacked.

Tasks write under names of their own, and the driver renames what succeeded:
readers never see the file of a task that was lost or ran twice.
"""

from __future__ import annotations

import base64
import datetime as dt
import itertools
import posixpath
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter,
                                    In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)

SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, headers map<string,string>, payload binary")
# Header behind each column that filters can use.
HEADER_OF = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
             "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20
CHUNK = 64 << 10
UNFINISHED = "_unfinished-"
REVISITED_FROM = 1000      # payload bytes below which copies are stored in full
_GZIP_HEAD = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"   # followed by both lengths
_FULL_TEXT = "".join(map(chr, range(33, 127)))


# --- reading --------------------------------------------------------------

class _Plain:
    """The bytes of one record after another in a plain file."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.held, self.done = file, b"", False

    def more(self) -> bytes:
        return self.file.read(CHUNK)

    def read(self, size: int) -> bytes:
        own, self.held = self.held[:size], self.held[size:]
        return own if len(own) == size else own + self.file.read(size - len(own))

    def skip(self, size: int) -> None:
        own = min(size, len(self.held))
        self.held = self.held[own:]
        if size > own:
            self.file.seek(self.file.tell() + size - own)

    def next_record(self, left: int) -> bool:
        """Go on after `left` unread bytes and the line breaks between records."""
        self.skip(left)
        while True:
            self.held = self.held.lstrip(b"\r\n")
            if self.held:
                return True
            self.held = self.more()
            if not self.held:
                return False


class _Gzip(_Plain):
    """The same for a file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile):
        super().__init__(file)
        self.packed, self.unpack, self.start, self.length = b"", None, 0, None

    def more(self) -> bytes:
        while self.unpack is not None and not self.unpack.eof:
            self.packed = self.packed or self.file.read(CHUNK)
            if not self.packed:
                raise EOFError("a record ends in the middle")
            text = self.unpack.decompress(self.packed, CHUNK)
            self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
            if text:
                return text
        return b""

    def read(self, size: int) -> bytes:
        parts, found = [self.held], len(self.held)
        while found < size and (text := self.more()):
            parts.append(text)
            found += len(text)
        text = b"".join(parts)
        self.held = text[size:]
        return text[:size]

    def skip(self, size: int) -> None:
        while size > len(self.held):
            size -= len(self.held)
            self.held = self.more()
            if not self.held:
                return
        self.held = self.held[size:]

    def next_record(self, left: int) -> bool:
        if self.unpack is not None:
            if self.length is not None:
                self.file.seek(self.start + self.length)
                self.packed = b""
            else:
                while self.more():
                    pass
        self.packed = self.packed or self.file.read(CHUNK)
        if not self.packed:
            return False
        if len(self.packed) < 24:
            self.packed += self.file.read(24 - len(self.packed))
        self.start = self.file.tell() - len(self.packed)
        stated = self.packed.startswith(_GZIP_HEAD)
        self.length = struct.unpack_from("<I", self.packed, len(_GZIP_HEAD))[0] if stated else None
        self.unpack, self.held = zlib.decompressobj(31), b""
        self.held = self.more()
        return True


def _head(record: _Plain, most: int | None = None) -> tuple[str, dict[str, str], int]:
    """First line and headers (names in lower case) up to the empty line, and their size."""
    text = record.held
    while (end := text.find(b"\r\n\r\n")) < 0 and (most is None or len(text) < most) and (more := record.more()):
        text += more
    if end < 0 or most is not None and end + 4 > most:
        record.held = text
        return "", {}, 0
    record.held = text[end + 4:]
    first, *lines = text[:end].decode("utf-8", "replace").split("\r\n")
    headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    return first, headers, end + 4


def hex_digest(value: str | None) -> str | None:
    """A digest header's value in lower-case hexadecimal; SHA-1 is usually written in base 32."""
    name, _, text = (value or "").rpartition(":")
    if name.lower() == "sha1" and len(text) == 32:
        return base64.b32decode(text.upper()).hex()
    return text.lower() or None


def _value(column: str, headers: dict[str, str]) -> str | None:
    value = headers.get(HEADER_OF[column])
    if column == "payload_digest":
        return hex_digest(value)
    return value.removeprefix("<").removesuffix(">") if value and column in ("record_id", "refers_to") else value


def read_records(file: pa.NativeFile, wanted: Callable[[dict[str, str]], bool], payloads: bool) -> Iterator[tuple]:
    """The records of one file whose headers are `wanted`, as rows of SCHEMA."""
    start = file.read(2)
    file.seek(0)
    record = (_Gzip if start == b"\x1f\x8b" else _Plain)(file)
    left = 0
    while record.next_record(left):
        version, headers, _ = _head(record)
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins where one should, but {version[:40]!r}")
        left = int(headers.get("content-length", 0))
        if not wanted(headers):
            continue
        length = None
        if headers.get("content-type", "").startswith("application/http"):
            _, http, size = _head(record, left)
            left -= size
            length = http.get("content-length")
        length = int(length) if (length or "").isdecimal() else left
        payload = None
        if payloads and headers.get("warc-type") != "revisit":
            payload, left = record.read(left), 0
        yield (*(_value(c, headers) for c in HEADER_OF), length, headers, payload)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool, partition_bytes: int, least_partitions: int):
        self.path, self.payloads = path, payloads
        self.partition_bytes, self.least_partitions = partition_bytes, least_partitions
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column not in HEADER_OF:
                yield f
            elif isinstance(f, (EqualTo, EqualNullSafe)) and f.value is not None:
                self.tests.append(("in", column, {f.value}))
            elif isinstance(f, In):
                self.tests.append(("in", column, {v for v in f.value if v is not None}))
            elif isinstance(f, StringStartsWith):
                self.tests.append(("prefix", column, f.value))
            elif isinstance(f, IsNotNull):
                self.tests.append(("present", column, None))
            else:
                yield f

    def wanted(self, headers: dict[str, str]) -> bool:
        for kind, column, value in self.tests:
            own = _value(column, headers)
            if own is None or kind == "in" and own not in value or kind == "prefix" and not own.startswith(value):
                return False
        return True

    def partitions(self) -> Sequence[InputPartition]:
        """Files dealt in order of their names, until a partition is full."""
        system, path = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(path)
        if info.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [info] if info.is_file else sorted(
            (i for i in system.get_file_info(fs.FileSelector(path, recursive=True))
             if i.is_file and not posixpath.basename(i.path).startswith(("_", "."))), key=lambda i: i.path)
        most = min(self.partition_bytes, sum(f.size for f in files) / self.least_partitions)
        plans, size = [Files([])], 0
        for file in files:
            if plans[-1].paths and size + file.size > most:
                plans.append(Files([]))
                size = 0
            plans[-1].paths.append(file.path)
            size += file.size
        return plans

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(c, pa.string()) for c in HEADER_OF] + [
            ("payload_bytes", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for row in read_records(file, self.wanted, self.payloads):
                    rows.append(row)
                    size += 1000 + len(row[-1] or b"")
                    if size >= BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, size = [], 0
        if rows:
            yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows)]
    columns[7] = [list(h.items()) for h in columns[7]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


# --- writing --------------------------------------------------------------

def _address(text: str) -> str:
    """`text` without characters that a header cannot hold."""
    return quote(text, safe=_FULL_TEXT)


def record_bytes(kind: str, record_id: str, uri: str | None, date: str, refers_to: str | None, digest: str,
                 length: int, payload: bytes | None) -> bytes:
    """One record. A revisit keeps the answer's headers and leaves out its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    payload = b"" if kind == "revisit" else payload or b""
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{_address(record_id)}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {_address(uri)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_address(refers_to)}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return b"".join(["WARC/1.1\r\n".encode(), "\r\n".join(lines).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def gzip_member(record: bytes) -> bytes:
    """The record as a gzip member that states its own length."""
    pack = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = pack.compress(record) + pack.flush()
    total = len(_GZIP_HEAD) + 8 + len(body) + 8
    ends = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return _GZIP_HEAD + struct.pack("<II", total, len(record) & 0xFFFFFFFF) + body + ends


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, date: str):
        self.path, self.date = path, date

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path, recursive=True)
        name = uuid.uuid4().hex
        names = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
        with system.open_output_stream(f"{path}/{UNFINISHED}{name}") as file:
            for batch in iterator:
                for at in range(0, len(batch), 256):   # a few rows at a time become Python objects
                    rows = zip(*(batch.column(n).slice(at, 256).to_pylist() for n in names))
                    for kind, key, uri, refers_to, digest, length, payload in rows:
                        file.write(gzip_member(record_bytes(kind, key, uri, self.date, refers_to, digest, length, payload)))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, path = fs.FileSystem.from_uri(self.path)
        for number, message in enumerate(messages):
            if message is not None:
                system.move(f"{path}/{UNFINISHED}{message.name}", f"{path}/{number:06d}-{message.name}.warc.gz")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Unfinished files stay; readers ignore them."""


class WarcSource(DataSource):
    """`spark.read.format("warc").load(path)`, a file or a folder.

    Options: `payloads` (`false` leaves payloads unread, null),
    `partition_bytes` (the most that a partition of several files holds) and
    `least_partitions` (wanted, if there are as many files). Writing takes the
    columns that `archive_records` returns.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true",
                          int(self.options.get("partition_bytes", PARTITION_BYTES)),
                          int(self.options.get("least_partitions", 1)))

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; write to a new folder")
        return WarcWriter(self.options["path"], dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))


def register(spark: SparkSession) -> None:
    """Make the source known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of a WARC file or a folder of them."""
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).option(
        "least_partitions", spark.sparkContext.defaultParallelism).load(path)


def archive_records(pages: DataFrame, id_col: str, url_col: str, html_col: str,
                    revisited_from: int = REVISITED_FROM) -> DataFrame:
    """One record per page. Of pages with equal payloads of at least
    `revisited_from` bytes, that with the greatest id is a response and the others
    revisit it; all others are responses.

    Null payloads count as empty. Rows that repeat the greatest id are all
    responses; a null id counts as the smallest and is named `none`.
    """
    text = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), text.cast("binary").alias("payload"),
                        F.octet_length(text).cast("long").alias("payload_bytes"), F.sha2(text.cast("binary"), 256).alias("sha256"))
    # Only payloads that occur twice; counted before they are shuffled.
    repeated = rows.filter(F.col("payload_bytes") >= revisited_from).groupBy(F.col("sha256").alias("same")).agg(
        F.max("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1 and first is not null")
    record = lambda key: F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("none")))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    return rows.join(repeated, F.col("sha256") == F.col("same"), "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), record(F.col("id")).alias("record_id"),
        F.col("target_uri").cast("string").alias("target_uri"), F.when(revisit, record(F.col("first"))).alias("refers_to"),
        F.sha1("payload").alias("payload_digest"), "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to WARC files in `folder`, one per task."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(folder)
