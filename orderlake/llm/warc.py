"""Web archives (WARC): writing pages with revisit records, and a splittable reader.

Each record is a gzip member of its own.  The reader cuts archives into byte
ranges: a task looks for gzip magic in its range, takes a candidate for a member
only if it decodes to a WARC header, and owns the records that start inside its
range, reading past the end to finish the last one.  So one large archive is read
by many tasks, and each record exactly once.

Paths may be of any file system that pyarrow opens; archives go to shared storage.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import reading_tasks

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_type string, record_id string, target_uri string, payload_bytes long, "
    "payload_digest string, refers_to string, digest_matches boolean, payload string"
)
#: Bytes a task reads, or hands to the decoder, at a time.
READ_BYTES = 1 << 20
FEED_BYTES = 1 << 14


def record_uri(value: object) -> str:
    return f"<urn:page:{'' if value is None or value != value else quote(str(value), safe='')}>"


def record_bytes(kind: str, record_id: str, uri: str | None, refers_to: str | None, digest: str, payload: bytes) -> bytes:
    """One WARC record.  A revisit keeps the response's HTTP header, with the length, and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", "WARC-Date: 1970-01-01T00:00:00Z"]
    if uri is not None:
        head.append("WARC-Target-URI: " + uri.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if kind == "revisit":
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {refers_to}"]
    head += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return VERSION + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_first_copies(pages: DataFrame, page_id: str, payload: str, least_bytes: int) -> DataFrame:
    """Adds ``digest`` and ``first``, the smallest id with an equal payload, where there are several.

    Only digests and ids are grouped; digests that many pages share are
    combined before the shuffle.
    """
    data = F.encode(F.coalesce(F.col(payload), F.lit("")), "utf-8")
    hashed = pages.withColumn("digest", F.unhex(F.sha2(data, 256)))
    firsts = (
        hashed.where(F.octet_length(payload) >= least_bytes).groupBy("digest")
        .agg(F.min(page_id).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    return hashed.join(firsts, "digest", "left")


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
    least_bytes: int = 100, level: int = 3,
) -> DataFrame:
    """Write one record for each page into gzip archives in ``folder``; returns (path, size, records).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it; rows that repeat that
    id are responses too.  A null payload is empty.  The listing is written beside
    the archives and names only those of tasks that succeeded, so files that a
    lost executor left are never read.
    """
    marked = with_first_copies(
        pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.col(payload).alias("payload")), "id", "payload", least_bytes)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        path, out, size, n = "", None, 0, 0
        for batch in batches:
            for page, uri, text, digest, first, again in zip(*(batch[c] for c in ("id", "url", "payload", "digest", "first", "again"))):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    path = posixpath.join(folder, name)
                    out = files.open_output_stream(posixpath.join(root, name), compression=None)
                kind = "revisit" if again else "response"
                record = record_bytes(kind, record_uri(page), uri, first if again else None, bytes(digest).hex(), (text or "").encode())
                packer = zlib.compressobj(level, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                size, n = size + len(member), n + 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "size": [size], "records": [n]})

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    again = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = marked.select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest", again.alias("again"),
        F.concat(F.lit("<urn:page:"), F.url_encode(F.col("first").cast("string")), F.lit(">")).alias("first"))
    listing = posixpath.join(folder, "listing")
    rows.mapInPandas(write, "path string, size long, records long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


class Range:
    """Bytes of a file from ``start`` on, read ahead in steps."""

    def __init__(self, file, size: int, start: int):
        self.file, self.size, self.start = file, size, start
        self.needed = start
        self.data = b""

    def at(self, position: int, n: int) -> bytes:
        """Up to ``n`` bytes at ``position``; bytes before ``needed`` may be gone."""
        have = self.start + len(self.data)
        if position + n > have and have < self.size:
            more = self.file.read_at(min(max(READ_BYTES, position + n - have), self.size - have), have)
            self.data = self.data[max(0, self.needed - self.start) :] + more
            self.start = max(self.start, self.needed)
        offset = position - self.start
        return self.data[offset : offset + n]


def member_at(source: Range, position: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at ``position`` and where the member ends, or None."""
    unpacker, parts, n, at = zlib.decompressobj(31), [], 0, position
    while not unpacker.eof:
        fed = source.at(at, FEED_BYTES)
        if not fed:
            return None
        try:
            parts.append(unpacker.decompress(fed))
        except zlib.error:
            return None
        n += len(parts[-1])
        at += len(fed)
        if n >= len(VERSION) and len(parts) < 3 and not b"".join(parts).startswith(VERSION):
            return None
    record = b"".join(parts)
    return (record, at - len(unpacker.unused_data)) if record.startswith(VERSION) else None


def members(source: Range, start: int, end: int) -> Iterator[bytes]:
    """WARC records whose gzip member starts from ``start`` up to, not including, ``end``."""
    position = start
    while position < end:
        source.needed = position  # a member that turns out to be none is searched again from here
        seen = source.at(position, min(FEED_BYTES, end - position + 2))
        found = seen.find(MAGIC)
        if found < 0:
            if len(seen) <= 2:
                return
            position += len(seen) - 2
            continue
        position += found
        if position >= end:
            return
        source.needed = position
        member = member_at(source, position)
        if member is None:
            position += 1
        else:
            yield member[0]
            position = member[1]


def parse(record: bytes, keep_payload: bool) -> tuple:
    """Columns of one record; the digest of a payload that is there is computed anew."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    here = fields["WARC-Type"] == "response"
    digest = hashlib.sha256(payload).hexdigest() if here else stated
    uri = fields.get("WARC-Target-URI")
    uri = None if uri is None else uri.replace("%0D", "\r").replace("%0A", "\n").replace("%25", "%")
    ids = [None if x is None else unquote(x[len("<urn:page:") : -1]) for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To"))]
    return (fields["WARC-Type"], ids[0] or None, uri, size, digest, ids[1], digest == stated if here else None,
            payload.decode() if here and keep_payload else None)


def read_archives(listing: DataFrame, range_bytes: int = 4 << 20, keep_payload: bool = True) -> DataFrame:
    """Records of the archives in ``listing`` (path, size), read by byte ranges.

    A revisit has the length and digest of the payload it refers to, and a null
    payload.  An empty listing gives no rows.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, start in zip(batch["path"], batch["size"], batch["start"]):
                files, inner = fs.FileSystem.from_uri(path)
                with files.open_input_file(inner) as file:
                    rows, held = [], 0
                    for record in members(Range(file, size, start), start, min(size, start + range_bytes)):
                        rows.append(parse(record, keep_payload))
                        held += len(record)
                        if held > 8 * READ_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names)

    ranges = listing.select("path", "size", F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes))).alias("start"))
    return ranges.repartition(reading_tasks(listing), "path", "start").mapInPandas(read, RECORDS)
