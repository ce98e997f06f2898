"""Web archives: writing pages as WARC records, and reading archives that may be damaged.

An archive is a row of gzip members, one record in each. The reader checks every record. Where
a check fails it looks for the next member or version line that starts a valid record, goes on
from there, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = ("file string, offset long, length long, problem string, "
          "headers map<string,string>, http_headers map<string,string>, payload binary")
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
MARK = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
# Algorithms of payload digests that are checked.
DIGESTS = ("md5", "sha1", "sha256", "sha512")
WRONG_SUM = "wrong checksum"
# A gzip member that holds nothing. The text sink puts its separator after every row, and this
# one leaves the file a plain row of members.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CHUNK = 1 << 16


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def digest_matches(stated: str, payload: bytes) -> bool:
    """Whether a digest header fits a payload: ``algorithm:value``, in hex or base32 of either
    case, with or without padding. Unknown algorithms and notations cannot be checked, so they fit."""
    name, _, value = stated.strip().partition(":")
    name = name.lower().replace("-", "")
    if name not in DIGESTS:
        return True
    digest = hashlib.new(name, payload).digest()
    value = value.strip().rstrip("=").lower()
    forms = digest.hex(), base64.b32encode(digest).decode().rstrip("=").lower()
    return value in forms or len(value) not in map(len, forms)


def _record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One page as a gzip member. A revisit has the page's HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", "%20", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per page into new archives in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is written in full and the others refer to it. A null payload is empty, and a
    null URL is left out.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256))
    firsts = (rows.where(F.octet_length("body") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))

    @F.arrow_udf("binary")
    def member(ids: pa.Array, urls: pa.Array, bodies: pa.Array, refers: pa.Array) -> pa.Array:
        columns = (x.to_pylist() for x in (ids, urls, bodies, refers))
        return pa.array([_record(*row, date) for row in zip(*columns)], pa.binary())

    (rows.join(firsts, "digest", "left")
     .select(member("id", "url", "body", F.expr("nullif(first, id)")).cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .text(path))


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {k.strip().lower(): v.strip() for k, _, v in pairs if k.strip()}


def _parse(data: bytes, at: int) -> tuple[int, dict]:
    """The record at ``at`` and its end; raises ValueError if a check fails."""
    head = data.find(b"\r\n\r\n", at)
    if not data.startswith(VERSION, at) or head < 0:
        raise ValueError("no version line and headers")
    headers = _fields(data[at:head].split(b"\r\n")[1:])
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = head + 4
    end = start + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    payload, http = data[start:end], {}
    if headers.get("content-type", "").startswith("application/http"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(top.split(b"\r\n")[1:])
    if headers.get("warc-type") != "revisit" and not digest_matches(headers.get("warc-payload-digest", ""), payload):
        raise ValueError("wrong payload digest")
    return end + 4, {"problem": None, "headers": headers, "http_headers": http, "payload": payload}


def _unzip(data: memoryview, at: int) -> tuple[int, bytes, str | None]:
    """Where the gzip member at ``at`` ends, what it holds, and what is wrong with it.

    A damaged member ends where the damage shows, and holds what came before that.
    """
    unzip, out, step = zlib.decompressobj(31), [], CHUNK
    while not unzip.eof:
        if at >= len(data):
            return at, b"".join(out), "member breaks off"
        before = unzip.copy()
        try:
            out.append(unzip.decompress(data[at:at + step]))
        except zlib.error as e:
            if step == 1:
                return at, b"".join(out), WRONG_SUM if "incorrect data" in str(e) else "damaged member"
            # A failed step gives nothing, so it is taken again byte by byte.
            unzip, step = before, 1
            continue
        at = min(at + step, len(data)) - len(unzip.unused_data)
    return at, b"".join(out), None


def _packed_end(data: memoryview, at: int, size: int) -> int:
    """Where the first ``size`` bytes that the gzip member at ``at`` holds end in the file."""
    # With one byte left to come, the member's checksum is not reached.
    unzip, size = zlib.decompressobj(31), size - 1
    while size:
        size -= len(unzip.decompress(data[at:at + CHUNK], size))
        at = min(at + CHUNK, len(data)) - len(unzip.unconsumed_tail)
    return at


def _member(data: bytes, at: int) -> tuple[int, list[dict], str | None]:
    """Records and gaps of the gzip member at ``at``, their end, and what is wrong after it."""
    view = memoryview(data)
    end, inner, problem = _unzip(view, at)
    found = list(records(inner))
    good = [k for k, r in enumerate(found) if not r["problem"]]
    if found and not good:
        return at, [], problem or found[0]["problem"]
    if problem:
        # A wrong checksum has no place. If every record passes, any of them may be the damaged one.
        if not good or problem == WRONG_SUM and len(good) == len(found):
            return at, [], problem
        last = found[good[-1]]
        found, end = found[:good[-1] + 1], _packed_end(view, at, last["offset"] + last["length"])
    return end, [{k: v for k, v in r.items() if k not in ("offset", "length")} for r in found], problem


def records(data: bytes) -> Iterator[dict]:
    """Records and gaps of a whole archive, compressed by record, as a whole or not at all.

    Offsets and lengths are those of the bytes in the file; for records they span the member, or
    the part of a damaged member that could be read.
    """
    at, gap, problem = 0, 0, None
    while at < len(data):
        if data.startswith(MEMBER, at):
            end, found, trouble = _member(data, at)
        else:
            try:
                end, record = _parse(data, at)
                found, trouble = [record], None
            except ValueError as e:
                end, found, trouble = at, [], str(e)
        if end > at:
            if problem:
                yield {"offset": gap, "length": at - gap, "problem": problem}
            yield from ({"offset": at, "length": end - at} | r for r in found)
            gap, problem = end, None
        if trouble:
            problem = problem or trouble
            mark = MARK.search(data, max(end, at + 1))
            end = mark.start() if mark else len(data)
        at = end
    if problem and gap < len(data):
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``, and every gap that had to be skipped.

    A record has null ``problem``; header names are in lower case. A gap has the reason in
    ``problem`` and no headers or payload. An archive is read whole by one task.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for r in records(content.as_py()):
                    rows.append([name.as_py(), r["offset"], r["length"], r["problem"],
                                 *[list(r[k].items()) if k in r else None for k in ("headers", "http_headers")],
                                 r.get("payload")])
                    size += len(r.get("payload") or b"")
                    if size > 32 << 20:
                        yield pa.RecordBatch.from_arrays(_columns(rows), SCHEMA.names)
                        rows, size = [], 0
                yield pa.RecordBatch.from_arrays(_columns(rows), SCHEMA.names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, RECORD)


FIELDS = pa.map_(pa.string(), pa.string())
SCHEMA = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                    ("problem", pa.string()), ("headers", FIELDS), ("http_headers", FIELDS),
                    ("payload", pa.binary())])


def _columns(rows: list[list]) -> list[pa.Array]:
    return [pa.array([r[k] for r in rows], t) for k, t in enumerate(SCHEMA.types)]
