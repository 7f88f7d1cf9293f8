r"""Web pages in WARC archives: a writer, and a reader that splits archives by byte ranges.

Every record is a gzip member of its own.  The reader deals byte ranges of all archives to tasks.  A
task looks for the gzip magic from the start of its range, takes a candidate for a record only if it
decodes to a WARC header, and owns the records that start inside its range.

Archives are written and read with ``pyarrow.fs``, so their folder may be on any file system that it
knows and that all executors reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coolcrew.session import checkpointed

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
RANGES_AT_ONCE = 16  # tasks per core at most
READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/profile/revisit/identical-payload-digest"
PAGE_URI = "urn:page:"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{PAGE_URI}{'' if page_id is None else page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if revisit:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{PAGE_URI}{refers_to}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}"]).encode()
    return head + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page (page_id, url, html) and return the archives: path, bytes.

    Of pages with equal payloads, that with the largest page_id is a response and the others revisit
    it.  If several rows have that page_id, the last one in the table is the response, so ``pages`` should be
    a stored table, whose rows keep their places.  Null html is an empty payload.  Each attempt of a task
    writes a file of its own, and only files of finished tasks are returned.
    """
    digest = F.sha1(F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), "html", digest.alias("digest"),
                        F.struct("page_id", F.monotonically_increasing_id()).alias("place"))
    # Narrow rows decide; the few pages that revisit another are then joined to the pages.
    same = rows.groupBy("digest").agg(F.max("place").alias("last"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = rows.join(same.select(F.col("digest").alias("_digest"), "last"), F.col("digest") == F.col("_digest"), "left")
    rows = rows.withColumn("refers_to", F.col("last.page_id"))
    revisit = F.col("last").isNotNull() & ~F.col("place").eqNullSafe(F.col("last"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        path, size = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0
        first = next(batches, None)
        if first is None:
            return
        system.create_dir(root, recursive=True)
        with system.open_output_stream(path, compression=None) as out:
            while first is not None:
                for row in first.to_pylist():
                    payload = (row["html"] or "").encode()
                    pack = zlib.compressobj(wbits=31)
                    data = record(row["page_id"], row["url"], payload, payload_digest(payload), row["refers_to"], row["revisit"])
                    size += out.write(pack.compress(data) + pack.flush())
                first = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], names=["path", "bytes"])

    return checkpointed(rows.select("page_id", "url", "html", "refers_to", revisit.alias("revisit")).mapInArrow(write, "path string, bytes long"))


class _Window:
    """Bytes of a file from a moving position on."""

    def __init__(self, file: pa.NativeFile, at: int) -> None:
        self.file, self.at, self.data = file, at, b""

    def more(self) -> bool:
        new = self.file.read_at(READ_BYTES, self.at + len(self.data))
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        self.at, self.data = self.at + n, self.data[n:]


def _member(window: _Window) -> bytes | None:
    """Decode the record at the window's start and move past it; None if there is none."""
    unpack, parts, fed = zlib.decompressobj(wbits=31), [], 0
    while not unpack.eof:
        if fed == len(window.data) and not window.more():
            return None
        try:
            parts.append(unpack.decompress(window.data[fed:]))
        except zlib.error:
            return None
        fed = len(window.data)
        head = parts[0] if len(parts[0]) > 4 else b"".join(parts)
        if len(head) > 4 and not head.startswith(b"WARC/"):
            return None
    window.skip(fed - len(unpack.unused_data))
    return b"".join(parts)


def records_from(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start at ``start`` or after it, but before ``end``."""
    window = _Window(file, start)
    while window.at < end:
        at = window.data.find(MAGIC)
        if at < 0:
            window.skip(max(0, len(window.data) - len(MAGIC) + 1))
            if not window.more():
                return
            continue
        window.skip(at)
        if window.at >= end:
            return
        found = _member(window)
        if found is None:
            window.skip(1)
        elif found.startswith(b"WARC/"):
            yield found


def _headers(head: bytes) -> dict[str, str]:
    """Header fields after the first line, by their names in lower case."""
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None


def parse_record(data: bytes) -> dict:
    """The columns of ``READ_SCHEMA`` for one record of any type; what its headers don't tell is null.

    Only ids that :func:`record` gives name a page.  The payload of an HTTP message is its body, that of
    any other record its whole block.  ``html`` is the payload of records that hold a page.
    """
    head, _, body = data.partition(b"\r\n\r\n")
    fields = _headers(head)
    length = _number(fields.get("content-length"))
    payload = body[:length] if length is not None else body.removesuffix(b"\r\n\r\n")
    kind, http = fields.get("warc-type"), b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = kind == "revisit"
    ids = {name: value[1:-1] if value.startswith("<") else value for name, value in fields.items() if name in ("warc-record-id", "warc-refers-to")}

    def page(name: str) -> int | None:
        value = ids.get(name, "")
        return _number(value.removeprefix(PAGE_URI)) if value.startswith(PAGE_URI) else None

    digest = fields.get("warc-payload-digest")
    return {
        "page_id": page("warc-record-id"), "payload_bytes": _number(_headers(http).get("content-length")) if revisit else len(payload),
        "payload_digest": (digest and digest.removeprefix("sha1:")) if revisit else payload_digest(payload),
        "record_type": kind, "refers_to": page("warc-refers-to") if revisit else None, "url": fields.get("warc-target-uri"),
        "html": payload.decode("utf-8", "replace") if kind in ("response", "resource", "conversion") else None,
        "record_id": ids.get("warc-record-id"), "refers_to_id": ids.get("warc-refers-to"),
    }


READ_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, html string, "
               "record_id string, refers_to_id string")


def read_archives(archives: DataFrame, folder: str, columns: list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``columns`` of every record in ``archives`` (path, bytes) of ``folder``, read in parallel byte ranges."""
    start = F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start")
    ranges = archives.filter("bytes > 0").select("path", start)
    kinds = {c.split()[0]: c for c in READ_SCHEMA.split(", ")}
    types = {"long": pa.int64(), "string": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _open(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with system.open_input_file(part["path"]) as file:
                    rows: list[dict] = []
                    size = 0
                    for data in records_from(file, part["start"], part["start"] + range_bytes):
                        rows.append(parse_record(data))
                        size += len(data) if "html" in columns else 100
                        if size > READ_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
                    yield _batch(rows)

    def _batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], types[kinds[c].split()[1]]) for c in columns], names=columns)

    # With a number of its own, adaptive execution doesn't merge these tiny rows into one task.
    tasks = min(ranges.count(), RANGES_AT_ONCE * ranges.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(max(tasks, 1), "path", "start").mapInArrow(read, ", ".join(kinds[c] for c in columns))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder`` and report every record as read back from them."""
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_archives(write_archives(pages, folder), folder, columns)
