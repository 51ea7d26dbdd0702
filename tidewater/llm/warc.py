"""Read and write web archives (WARC files) as a Spark data source.

Every record is a gzip member of its own, as is usual. A field in the member's
header, which other programs ignore, holds its length, so that reading can go
on to the next record without unpacking this one. Headers are read first;
payloads are unpacked only if the reader asks for them and the headers pass the
query's filters.

    write_archives(records, path)
    read_archives(spark, path).where("record_type = 'response'")
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tidewater.llm.tables import stored
from tidewater.session import scratch_path
from tidewater.sources.files import read_table

HEADERS = "record_id string, record_type string, target_uri string, date string, refers_to string, payload_digest string, payload_bytes long"
#: Bytes after which a task begins another file, and bytes of files that one task reads.
FILE_BYTES = 1 << 30
READ_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_END = b"\r\n\r\n"
_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


def _located(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/*", "/", path))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(value: str) -> str:
    """A value on one line: white space and control characters are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", value)


def _packed(record: bytes) -> bytes:
    """A gzip member whose extra field ``tw`` holds the member's length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHQ", 12, b"tw", 8, 24 + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _record(row: dict, date: str) -> bytes:
    """A response with its payload, or a revisit, which has the headers only."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    block = http if row["record_type"] == "revisit" else http + payload
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{_header_value(row['record_id'])}>", "WARC-Date": date,
              "WARC-Target-URI": row["target_uri"] and _header_value(row["target_uri"]),
              "WARC-Payload-Digest": f"sha1:{_digest(payload)}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{_header_value(row['refers_to'])}>"
    lines = "\r\n".join(f"{name}: {value}" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}".encode() + _END + block + _END


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; the commit lists them in one small
    file, without which readers don't see them. Leftovers of lost tasks are
    never listed."""

    def __init__(self, path: str, date: str) -> None:
        self.path, self.date = path, date

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files, root = _located(self.path)
        names, out = [], None
        for batch in batches:
            for row in range(batch.num_rows):
                if out is None or out.tell() >= FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{root}/{names[-1]}", compression=None)
                out.write(_packed(_record({c: batch.column(c)[row].as_py() for c in batch.schema.names}, self.date)))
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = _located(self.path)
        with files.open_output_stream(f"{root}/_written-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([name for m in messages if m for name in m.names]).encode())


class _Record:
    """One record of a file, unpacked only as far as it is looked at."""

    def __init__(self, file: io.BufferedReader, at: int) -> None:
        self.file, self.at, self.seen, self.done = file, at, b"", False
        file.seek(at)
        head = file.read(24)
        self.packed = head[:2] == b"\x1f\x8b"
        self.length = struct.unpack("<Q", head[16:24])[0] if self.packed and head[3] & 4 and head[12:14] == b"tw" else None
        self.unpacker = zlib.decompressobj(31)
        self._take(head)

    def _take(self, raw: bytes) -> None:
        self.done = not raw
        self.seen += self.unpacker.decompress(raw) if self.packed else raw
        if self.packed and self.unpacker.eof:
            self.done, self.length = True, self.file.tell() - len(self.unpacker.unused_data) - self.at

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where the first ``mark`` from ``start`` on ends; the record's end if there is none."""
        while (found := self.seen.find(mark, start)) < 0 and not self.done:
            self._take(self.file.read(4096))
        return found + len(mark) if found >= 0 else len(self.seen)

    def bytes(self, start: int, end: int) -> bytes:
        parts = [self.seen]
        have = len(self.seen)
        while have < end and not self.done:
            self.seen = b""
            self._take(self.file.read(1 << 16))
            parts.append(self.seen)
            have += len(self.seen)
        self.seen = b"".join(parts)
        return self.seen[start:end]

    def end(self, block_end: int) -> int:
        """Where the next record starts."""
        if not self.packed:
            return self.at + block_end + len(_END)
        while self.length is None and not self.done:
            self.seen = b""
            self._take(self.file.read(1 << 16))
        if self.length is None:
            raise ValueError(f"a record at {self.at} is cut off")
        return self.at + self.length


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if value}


def records(file: io.BufferedReader, size: int, wanted: Callable[[dict], bool], payloads: bool, verify: bool) -> Iterator[dict]:
    """The records of a file whose headers are ``wanted``, with payloads if asked for."""
    at = 0
    while at < size:
        record = _Record(file, at)
        start = record.until(_END)
        fields = _fields(record.seen[:start])
        if not record.seen.startswith(b"WARC/") or "content-length" not in fields:
            raise ValueError(f"no record at {at}")
        end = start + int(fields["content-length"])
        row = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields.get("warc-type"),
               "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
               "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
        if wanted(row):
            http = {}
            if fields.get("content-type", "").startswith("application/http") and end > start:
                first = min(record.until(_END, start), end)
                http, start = _fields(record.seen[start:first]), first
            row["payload_bytes"] = end - start
            if row["record_type"] == "revisit":  # the payload is that of another record
                row["payload_bytes"] = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
            elif payloads:
                row["payload"] = record.bytes(start, end)
                if len(row["payload"]) < end - start:
                    raise ValueError(f"the record at {at} is cut off")
                if verify and row["payload_digest"] not in (None, _digest(row["payload"])):
                    raise ValueError(f"the payload of {row['record_id']} has another digest than its header says")
            yield row
        at = record.end(end)


_TESTS = {
    EqualTo: lambda f, value: value == f.value,
    In: lambda f, value: value in f.value,
    StringStartsWith: lambda f, value: value is not None and value.startswith(f.value),
    IsNotNull: lambda f, value: value is not None,
}


@dataclass
class Files(InputPartition):
    names: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, verify: bool) -> None:
        self.path, self.columns, self.verify, self.filters = path, schema.names, verify, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over the filters that headers can answer; Spark applies the others."""
        for f in filters:
            if type(f) in _TESTS and f.attribute[0] in ("record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest"):
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files, small ones together, by the lists of what was written or else all archives of the folder."""
        files, root = _located(self.path)
        found = {f.base_name: f for f in files.get_file_info(FileSelector(root)) if f.is_file}
        lists = [f.path for name, f in found.items() if name.startswith("_written-")]
        names = [n for n in found if n.endswith((".warc", ".warc.gz"))]
        if lists:
            names = [name for path in lists for name in json.loads(files.open_input_stream(path).read())]
        tasks, room = [], 0
        for name in sorted(names):
            if found[name].size > room:
                tasks.append(Files([]))
                room = READ_BYTES
            tasks[-1].names.append(name)
            room -= found[name].size
        return tasks or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        files, root = _located(self.path)
        wanted = lambda row: all(_TESTS[type(f)](f, row[f.attribute[0]]) for f in self.filters)
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        batch = lambda rows: pa.record_batch({c: pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in self.columns})
        for name in partition.names:
            rows, held = [], 0
            with files.open_input_file(f"{root}/{name}") as source:
                for row in records(io.BufferedReader(source, 1 << 20), source.size(), wanted, "payload" in self.columns, self.verify):
                    rows.append(row)
                    held += 200 + len(row.get("payload") or b"")
                    if held > _BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)


class WarcDataSource(DataSource):
    """``warc``: a folder of archives. Options: ``verify`` (check payloads against their digests), ``date`` of new records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{HEADERS}, payload binary"

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, self.options.get("verify") == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to")
        files, root = _located(self.options["path"])
        files.create_dir(root)
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        return WarcWriter(self.options["path"], self.options.get("date", now))


def write_archives(records: DataFrame, path: str) -> None:
    """Add records to a folder of archives.

    ``records`` has ``record_id`` (not null), ``record_type`` (response or revisit), ``target_uri``,
    ``refers_to`` (for revisits) and ``payload`` (binary; null: empty). Of a revisit's payload only
    length and digest are written.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select("record_id", "record_type", "target_uri", "refers_to", "payload").write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True, verify: bool = False) -> DataFrame:
    """The records of a folder of archives, made here or elsewhere, as HEADERS say and their ``payload``.

    Filters on headers are applied before payloads are unpacked; for this the session's setting for
    filters on Python data sources is turned on. Without ``payloads`` none is unpacked and the column is
    absent. ``payload_bytes`` of a revisit is the length of the payload it stands for.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set(_PUSHDOWN, "true")
    columns = f"{HEADERS}, payload binary" if payloads else HEADERS
    return spark.read.format("warc").schema(columns).option("verify", str(verify).lower()).load(path)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records for :func:`write_archives` of web pages (``page_id, url, html``).

    Of pages with equal html of at least ``least_bytes`` bytes, those with the smallest id are
    responses and the others revisit them; all others are responses. A null html is empty; pages
    without an id revisit those with one.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    first = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1 AND first IS NOT NULL")
    # Stored, so that Spark knows its size and moves the pages only if it is large.
    pages = pages.join(stored(first.select("digest", "first"), "repeated-pages"), "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    return pages.select(name("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
                        F.col("url").alias("target_uri"), F.when(again, name("first")).alias("refers_to"), "payload")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read them back: responses with their payloads,
    which are checked, and revisits by their headers alone."""
    path = scratch_path(spark, "archives")
    write_archives(page_records(read_table(spark, tables_dir, "pages")), path)
    number = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast("long")
    listed = lambda archives, size: archives.select(
        number("record_id").alias("page_id"), size.alias("payload_bytes"), "payload_digest", "record_type", number("refers_to").alias("refers_to"))
    responses = read_archives(spark, path, verify=True).where("record_type = 'response'")
    revisits = read_archives(spark, path, payloads=False).where("record_type = 'revisit'")
    return listed(responses, F.octet_length("payload").cast("long")).unionAll(listed(revisits, F.col("payload_bytes")))
