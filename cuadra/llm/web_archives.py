"""WARC archives of web pages: written with revisits for repeated payloads, read with salvage of damaged files.

Each record is a gzip member of its own. The reader checks lengths and digests.
Where a check fails, it looks for the next member or version line that begins a
sound record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.tables import kept

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Members are unzipped in slices, so that a short one doesn't copy the rest of its archive.
SLICE_BYTES = 1 << 14
# Spark's text writer puts this between records: a gzip member without content.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)


@dataclass(frozen=True)
class ArchiveRule:
    """least_repeated: bytes from which on a repeated payload becomes a revisit; records_per_file: bounds a file."""

    least_repeated: int = 0
    records_per_file: int = 2000


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header and leaves the payload out."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (b"" if refers_to is not None else payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


@dataclass
class Found:
    """A record (fields and block) or, without fields, a gap; both with their range of bytes."""

    start: int
    end: int
    fields: dict[str, str] | None
    block: bytes


def _parsed(data: bytes, start: int) -> Found | None:
    """The record whose version line stands at `start`, if it is whole and its digest holds."""
    if not data.startswith(VERSION, start):
        return None
    body = data.find(b"\r\n\r\n", start)
    if body < 0:
        return None
    lines = data[start:body].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    end = body + 4 + int(size) if size.isdecimal() else -1
    if end < 0 or data[end:end + 4] != b"\r\n\r\n":
        return None
    block = data[body + 4:end]
    said = fields.get("warc-block-digest", "")
    if said.startswith("sha1:") and said[5:] != digest(block):
        return None
    return Found(start, end + 4, fields, block)


def _unzipped(data: memoryview, start: int) -> tuple[bytes, int, bool]:
    """Content of the member at `start`, the member's end, and whether it is whole; else what comes before the damage."""
    unzip, parts, at = zlib.decompressobj(31), [], start
    while at < len(data) and not unzip.eof:
        try:
            parts.append(unzip.decompress(data[at:at + SLICE_BYTES]))
        except zlib.error:
            break
        at = min(at + SLICE_BYTES, len(data))
    return b"".join(parts), at - len(unzip.unused_data), unzip.eof


def salvage(data: bytes, zipped: bool = True) -> Iterator[Found]:
    """All sound records of an archive in order, and the gaps between them.

    The records of one member share its range of bytes. A damaged member still gives
    the records before the damage, and is reported as a gap as well. Without
    `zipped`, only plain records are sought. No data gives nothing.
    """
    beginning = re.compile((re.escape(MEMBER) + b"|" if zipped else b"") + re.escape(VERSION))
    view = memoryview(data)
    at = gap = 0
    while at < len(data):
        if zipped and data.startswith(MEMBER, at):
            content, end, whole = _unzipped(view, at)
            found = [Found(at, end, f.fields, f.block) for f in salvage(content, zipped=False)]
            sound = whole and (not content or any(f.fields for f in found))
            if not sound:
                found = [f for f in found if f.fields]
        else:
            one = _parsed(data, at)
            found, end, sound = ([one], one.end, True) if one else ([], at, False)
        if sound and gap < at:
            yield Found(gap, at, None, b"")
        yield from found
        if sound:
            at = gap = end
        else:
            later = beginning.search(data, at + 1)
            at = later.start() if later else len(data)
    if gap < len(data):
        yield Found(gap, len(data), None, b"")


def write_archives(pages: DataFrame, path: str, rule: ArchiveRule = ArchiveRule()) -> None:
    """Writes one record per row of `pages` (page_id, url, html) into gzipped archives under `path`.

    Of equal payloads, the page with the largest page_id keeps the content and the
    others refer to it. A missing html is an empty payload. Rows without page_id
    never stand for others. Other columns are ignored.
    """
    payloads = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    payloads = payloads.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    # Kept apart from its grouping, this table lets Spark split the pages of a payload that very many share.
    repeated = payloads.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("holder"))
    holders = kept(repeated.filter("first < holder").select("digest", "holder"), "repeated-payloads")
    refers = (F.octet_length("html") >= rule.least_repeated) & (F.col("page_id") < F.col("holder"))

    def write(batches):
        for batch in batches:
            ids, refers_to = (batch[c].astype("Int64") for c in ("page_id", "refers_to"))
            yield pd.DataFrame({"member": [
                record(None if i is pd.NA else int(i), url, html.encode("utf-8", "surrogatepass"), None if r is pd.NA else int(r))
                for i, url, html, r in zip(ids, batch["url"], batch["html"], refers_to)]})

    members = (payloads.join(holders, "digest", "left").select("page_id", "url", "html", F.when(refers, F.col("holder")).alias("refers_to"))
               .mapInPandas(write, "member binary"))
    # The writer copies a text's bytes as they are, so members reach any storage that Spark can write to.
    (members.select(F.col("member").cast("string").alias("value")).write
     .option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("compression", "none").option("maxRecordsPerFile", rule.records_per_file).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under `path`, in any order.

    Columns: file, start, end; for records also page_id, record_type, url,
    payload, payload_bytes and payload_digest (both of the full payload, also for
    revisits, whose payload is NULL) and refers_to. Gaps have a NULL record_type.
    An archive may hold a member per record or many records in one member.
    One archive at a time is held in memory.
    """
    number = re.compile(r"<urn:page:(-?\d+)>")

    def of_page(text: str | None) -> int | None:
        m = number.fullmatch(text or "")
        return int(m[1]) if m else None

    def rows(name: str, data: bytes):
        for f in salvage(data):
            if f.fields is None:
                yield (name, f.start, f.end, *[None] * 7)
                continue
            head, _, payload = f.block.partition(b"\r\n\r\n")
            size = re.search(rb"(?im)^content-length:\s*(\d+)", head)
            kind = f.fields.get("warc-type")
            yield (name, f.start, f.end, of_page(f.fields.get("warc-record-id")), kind, f.fields.get("warc-target-uri"),
                   None if kind == "revisit" else payload, int(size[1]) if size else len(payload),
                   f.fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, of_page(f.fields.get("warc-refers-to")))

    names = ["file", "start", "end", "page_id", "record_type", "url", "payload", "payload_bytes", "payload_digest", "refers_to"]

    def read(batches):
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"]):
                out = pd.DataFrame(rows(name, bytes(data)), columns=names, dtype=object)
                yield out.astype({c: "Int64" for c in ("start", "end", "page_id", "payload_bytes", "refers_to")})

    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
            .mapInPandas(read, "file string, start long, end long, page_id long, record_type string, url string, payload binary, "
                               "payload_bytes long, payload_digest string, refers_to long"))
