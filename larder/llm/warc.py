"""Read and write web archives (WARC 1.1, one gzip member per record).

``WarcSource`` is a Python data source. Each file is one partition. Headers
are read first; records that a pushed-down filter on their headers rules out,
and payloads that the schema leaves out, are skipped without being unpacked:
the writer notes each member's length in its gzip header, so the reader can
seek to the next record. Archives of other writers have no such note and are
unpacked in full.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from larder.llm.rows import column

#: Column of a record, and the WARC header that holds it.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "committed-"
_LENGTH_FIELD = b"SL"
_HEAD_BYTES = 2048


def packed_member(data: bytes) -> bytes:
    """``data`` as a gzip member whose header gives the length of what follows it."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHI", 8, _LENGTH_FIELD, 4, len(body)) + body


def _clean(value: str) -> str:
    """A header value can't hold line ends; they are percent-encoded."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record_bytes(record: dict) -> bytes:
    """One record. A revisit has the HTTP headers of its payload, but not the payload."""
    payload = record.get("payload") or b""
    size = record["payload_bytes"] if record.get("payload_bytes") is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1"] + [f"{header}: {_clean(record[c])}" for c, header in HEADERS.items() if record.get(c) is not None]
    if record.get("record_type") == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    file: str | None


class WarcWriter(DataSourceArrowWriter):
    """One file per task; a manifest makes the files of all successful tasks visible at once."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for start in range(0, len(batch), 64):
                for record in batch.slice(start, 64).to_pylist():
                    if out is None:
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(packed_member(record_bytes(record)))
        if out is not None:
            out.close()
        return _Written(name if out is not None else None)

    def commit(self, messages: list) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{_MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.file for m in messages if m is not None and m.file]).encode())


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]) -> None:
        self.path = path
        self.columns = columns
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and IN on header columns; Spark applies the rest."""
        for one in filters:
            name = one.attribute[0] if isinstance(one, (EqualTo, In)) and len(one.attribute) == 1 else None
            if name not in HEADERS:
                yield one
                continue
            values = {one.value} if isinstance(one, EqualTo) else set(one.value)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[_File]:
        """Files named by manifests, or all archives where another program wrote them."""
        store, root = fs.FileSystem.from_uri(self.path)
        found = [f.path for f in store.get_file_info(fs.FileSelector(root, allow_not_found=True)) if f.is_file]
        manifests = [f for f in found if f.rpartition("/")[2].startswith(_MANIFEST)]
        if not manifests:
            return [_File(f) for f in sorted(found) if f.endswith(".warc.gz")]
        names = []
        for manifest in manifests:
            with store.open_input_stream(manifest) as file:
                names += json.loads(file.read())
        return [_File(f"{root}/{name}") for name in sorted(names)]

    def read(self, partition: _File) -> Iterator[tuple]:
        if partition is None:  # an empty folder
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as file:
            for member in _members(file):
                head = member.until(b"\r\n\r\n")
                if not head.startswith(b"WARC/"):
                    continue
                fields = _fields(head)
                record = {c: fields.get(header.lower()) for c, header in HEADERS.items()}
                if any(record[c] not in values for c, values in self.wanted.items()):
                    continue
                if "payload" in self.columns or "payload_bytes" in self.columns:
                    record |= _payload(member, fields, "payload" in self.columns)
                yield tuple(record.get(c) for c in self.columns)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _payload(member: _Member, fields: dict[str, str], unpack: bool) -> dict:
    """Size and bytes of what follows the HTTP headers, or of the block where there are none."""
    length = int(fields.get("content-length", 0))
    if not fields.get("content-type", "").startswith("application/http"):
        return {"payload_bytes": length, "payload": member.take(length) if unpack else None}
    http = member.until(b"\r\n\r\n")
    size = int(_fields(http).get("content-length", length - len(http)))
    return {"payload_bytes": size, "payload": member.take(length - len(http)) if unpack else None}


class _Member:
    """One gzip member, unpacked only as far as it is asked for."""

    def __init__(self, file: pa.NativeFile, start: int) -> None:
        self.file, self.start = file, start
        self.inflater = zlib.decompressobj(31)
        self.ready, self.at = b"", 0

    def _more(self) -> bool:
        if self.inflater.eof:
            return False
        data = self.inflater.unconsumed_tail or self.file.read(_HEAD_BYTES if not self.ready else 1 << 18)
        found = self.inflater.decompress(data, 1 << 20 if self.ready else _HEAD_BYTES)
        self.ready, self.at = self.ready[self.at :] + found, 0
        return bool(data or found)

    def until(self, end: bytes) -> bytes:
        """Up to and with ``end``, or all that is left."""
        while (found := self.ready.find(end, self.at)) < 0 and self._more():
            pass
        stop = len(self.ready) if found < 0 else found + len(end)
        taken, self.at = self.ready[self.at : stop], stop
        return taken

    def take(self, length: int) -> bytes:
        taken = BytesIO()
        while taken.tell() < length:
            part = self.ready[self.at : self.at + length - taken.tell()]
            taken.write(part)
            self.at += len(part)
            if not part and not self._more():
                break
        return taken.getvalue()

    def end(self) -> int:
        """Where the next member starts, found by unpacking the rest of this one."""
        self.at = len(self.ready)
        while self._more():
            self.at = len(self.ready)
        return self.file.tell() - len(self.inflater.unused_data)


def _members(file: pa.NativeFile) -> Iterator[_Member]:
    start, size = 0, file.size()
    while start < size:
        file.seek(start)
        head = file.read(20)
        noted = None
        if len(head) == 20 and head[3] == 4 and head[12:14] == _LENGTH_FIELD:
            noted = start + 20 + struct.unpack("<I", head[16:20])[0]
        file.seek(start)
        member = _Member(file, start)
        yield member
        start = noted if noted is not None else member.end()


class WarcSource(DataSource):
    """``format("warc")``; the path is a folder of archives that all executors reach."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def write_warc(records: DataFrame, path: str) -> None:
    """Append ``records`` to the folder ``path``.

    Columns are those of SCHEMA, in any order; missing and NULL ones leave out
    their header, other columns are ignored. ``payload_bytes`` is needed only
    where the payload itself is left out, as in revisits.
    """
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records of the archives in ``path``. Name ``columns`` to leave payloads packed.

    Turns on filter pushdown into Python data sources for the session.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc")
    if columns is not None:
        kinds = dict(field.split(" ") for field in SCHEMA.split(", "))
        reader = reader.schema(", ".join(f"{c} {kinds[c]}" for c in columns))
    return reader.load(path)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits are four of base 32."""
    sha1 = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(sha1, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, id: str = "page_id", url: str = "url", body: str = "html", least_bytes: int = 0) -> DataFrame:
    """Archive records of crawled pages, each payload stored once.

    Of pages with equal bodies of ``least_bytes`` or more, the one with the
    smallest id is a ``response``; the others are ``revisit`` records that refer
    to it. Shorter ones are all responses. A NULL body is an empty one. Pages
    that repeat an id and a body are all responses. Record ids are
    ``<urn:page:ID>``; a page with a NULL id gets none, and is a response only
    if no other page has its body.
    """
    rows = pages.select(column(id).alias("id"), column(url).alias("target_uri"), F.coalesce(column(body), F.lit("")).alias("body"))
    rows = rows.withColumn("digest", payload_digest(F.col("body")))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"))

    def urn(value: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(value).cast("string"), F.lit(">"))

    again = (F.octet_length("body") >= least_bytes) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    return rows.join(firsts, "digest").select(
        urn("id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit("1970-01-01T00:00:00Z").alias("date"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(again, urn("first")).alias("refers_to"),
        F.octet_length("body").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("body").cast("binary")).alias("payload"),
    )
