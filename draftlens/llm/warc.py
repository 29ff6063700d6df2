"""WARC archives of crawled pages: a writer and a sequential reader.

Each record is a gzip member of its own. The reader takes an archive as a stream: it decompresses one member after
the other in small steps, reads as many bytes as the record's Content-Length says and checks the digests, so it
never holds more than one record. A page whose payload another page has too is stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.tables import corpus_table, written
from draftlens.session import work_path

READ_BYTES = 1 << 18
#: An archive is closed once it is this long.
ARCHIVE_BYTES = 1 << 30
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_NAME = re.compile(r"<urn:page:(-?\d+)>")
HTTP_LENGTH = re.compile(rb"(?i)\r\ncontent-length:[ \t]*(\d+)")
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, intact boolean")


def sha1_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. With ``refers_to`` the payload is left out, its length and digest stay."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=PRINTABLE),
        "WARC-Payload-Digest": "sha1:" + sha1_text(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": "sha1:" + sha1_text(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode("ascii") + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) to new archives under ``folder``; returns their paths and record counts.

    Of the pages with equal payloads of at least ``min_bytes`` bytes the one with the largest page_id is a response
    and the others revisit it. A null html is an empty payload. ``folder`` must be shared by all executors. Every
    attempt of a task writes files of its own, and only those of the attempts that count are in the result.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    owners = (keyed.where(F.octet_length("html") >= min_bytes)
              .groupBy("digest").agg(F.max("page_id").alias("owner")))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("owner")), None).otherwise(F.col("owner"))
    records = keyed.join(owners, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        while row:
            name, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row and size < ARCHIVE_BYTES:
                    page_id, url, html, owner = row
                    member = record(page_id, url, html.encode("utf-8"), owner, date)
                    out.write(member)
                    count, size, row = count + 1, size + len(member), next(rows, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    return written(records.mapInArrow(write, "archive string, records long"), "archives")


class Members:
    """The gzip members of a stream, decompressed step by step."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.packed = b""
        self.plain = b""
        self.unpacker = None

    def open_next(self) -> bool:
        """Go to the next member; False at the end of the archive."""
        self.packed = self.packed or self.stream.read(READ_BYTES)
        self.plain, self.unpacker = b"", zlib.decompressobj(wbits=31)
        return bool(self.packed)

    def _more(self) -> bool:
        if self.unpacker.eof:
            return False
        packed = self.packed or self.stream.read(READ_BYTES)
        if not packed:
            raise EOFError("the archive ends within a record")
        self.plain += self.unpacker.decompress(packed, READ_BYTES)
        self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def head(self) -> dict[str, str]:
        """The fields up to the next empty line, names in lower case."""
        while b"\r\n\r\n" not in self.plain:
            if not self._more():
                raise EOFError("a record has no end of its head")
        head, _, self.plain = self.plain.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def read(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes of the member in parts."""
        while size:
            if not self.plain and not self._more():
                raise EOFError("a record is shorter than its Content-Length")
            part, self.plain = self.plain[:size], self.plain[size:]
            size -= len(part)
            if part:
                yield part

    def close(self) -> bytes:
        """What is left of the member."""
        rest = self.plain
        self.plain = b""
        while self._more():
            rest, self.plain = rest + self.plain, b""
        return rest


def page_number(name: str) -> int | None:
    """The page_id in a record's name; names given by other writers hold none."""
    found = PAGE_NAME.fullmatch(name)
    return int(found[1]) if found else None


def read_records(stream: pa.NativeFile, keep_payload: bool = False) -> Iterator[dict]:
    """The records of one archive in their order, also of archives from other writers.

    The payload of an HTTP message is what follows its head, that of another record, as ``warcinfo``, the whole block.
    ``intact`` says that framing and all SHA-1 digests given hold. A revisit has the digest that it states, and the
    length that its HTTP head states, if any.
    """
    members = Members(stream)
    while members.open_next():
        fields = members.head()
        block, payload, parts = hashlib.sha1(), hashlib.sha1(), []
        in_head = fields.get("content-type", "").lower().startswith("application/http")
        http, length = b"", 0
        for part in members.read(int(fields["content-length"])):
            block.update(part)
            if in_head:
                http += part
                if b"\r\n\r\n" not in http:
                    continue
                http, _, part = http.partition(b"\r\n\r\n")
                in_head = False
            payload.update(part)
            length += len(part)
            if keep_payload:
                parts.append(part)
        own, stated = (sha1_text(payload.digest()), sha1_text(block.digest())), []
        for name in ("warc-payload-digest", "warc-block-digest"):
            kind, _, digest = fields.get(name, "").partition(":")
            stated.append(digest if kind.lower() == "sha1" else None)
        revisit = fields["warc-type"] == "revisit"
        if revisit:
            found = HTTP_LENGTH.search(http)
            own, length = (stated[0], own[1]), int(found[1]) if found else None
        framed = members.close() == b"\r\n\r\n"
        row = {"page_id": page_number(fields.get("warc-record-id", "")), "url": fields.get("warc-target-uri"),
               "payload_bytes": length, "payload_digest": own[0], "record_type": fields["warc-type"],
               "refers_to": page_number(fields.get("warc-refers-to", "")),
               "intact": framed and all(s in (None, o) for s, o in zip(stated, own, strict=True))}
        yield row | ({"payload": b"".join(parts)} if keep_payload else {})


def read_archives(archives: DataFrame, keep_payload: bool = False) -> DataFrame:
    """The records of all archives listed in the column ``archive``, each archive read by one task from its start."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                files, name = FileSystem.from_uri(path)
                with files.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for row in read_records(stream, keep_payload):
                        rows.append(row)
                        size += 200 + len(row.get("payload", b""))
                        if size > 32 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=fields)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=fields)

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("intact", pa.bool_()), *([("payload", pa.binary())] if keep_payload else [])])
    return (archives.select("archive").repartition(max(1, archives.count()))
            .mapInArrow(read, RECORD_SCHEMA + (", payload binary" if keep_payload else "")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every crawled page, read the archives back and report each record."""
    archives = write_archives(corpus_table(spark, root, "pages"), work_path(spark, "llm", "warc"))
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
