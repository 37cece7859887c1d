"""Write web pages to WARC archives and read them back.

Each record is a gzip member of its own, so an archive can be read from the start in
one pass and in bounded memory. Pages with equal payloads are stored once: later ones
become revisit records that point to the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm.columns import set_aside
from attrition.session import cut_lineage, scratch_path

#: A task starts a new archive once the current one has this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 18

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _filesystem(folder: str):
    """The store that holds ``folder``, and the folder's path there. A plain path is a local one."""
    from pyarrow import fs

    if ":/" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else "".join(url.split()),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Inflated:
    """A forward reader over concatenated gzip members that holds one chunk at a time."""

    def __init__(self, stream):
        self.stream, self.inflate, self.ready = stream, zlib.decompressobj(31), bytearray()

    def _fill(self) -> bool:
        data = self.inflate.unconsumed_tail or self.inflate.unused_data or self.stream.read(READ_BYTES)
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(31)
        if not data:
            return False
        self.ready += self.inflate.decompress(data, 4 * READ_BYTES)
        return True

    def line(self) -> bytes:
        """The next line without its end; an archive cut off inside a line is an error."""
        while (end := self.ready.find(b"\r\n")) < 0:
            if not self._fill():
                if self.ready:
                    raise ValueError("the archive ends inside a record")
                return b""
        out = bytes(self.ready[:end])
        del self.ready[: end + 2]
        return out

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._fill():
                raise ValueError("the archive ends inside a record")
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out

    def more(self) -> bool:
        while not self.ready:
            if not self._fill():
                return False
        return True


def _headers(reader: _Inflated) -> dict[str, str]:
    out = {}
    while line := reader.line():
        name, _, value = line.decode("utf-8").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def read_records(stream) -> Iterator[dict]:
    """The records of an archive in order. Lengths frame them, and both digests are checked."""
    reader = _Inflated(stream)
    number = lambda uri: int(uri[len("<urn:page:"):-1]) if uri and uri != "<urn:page:>" else None
    while reader.more():
        if (version := reader.line()) not in (b"WARC/1.0", b"WARC/1.1"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        warc = _headers(reader)
        block = reader.take(int(warc["content-length"]))
        if reader.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        if warc["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"the block of {warc['warc-record-id']} doesn't match its digest")
        head, _, payload = block.partition(b"\r\n\r\n")
        http = dict(x.lower().split(b": ", 1) for x in head.split(b"\r\n")[1:])
        if warc["warc-type"] == "response" and warc["warc-payload-digest"] != f"sha1:{digest(payload)}":
            raise ValueError(f"the payload of {warc['warc-record-id']} doesn't match its digest")
        yield {
            "page_id": number(warc["warc-record-id"]), "url": warc.get("warc-target-uri"),
            "payload_bytes": int(http[b"content-length"]), "payload_digest": warc["warc-payload-digest"][5:],
            "record_type": warc["warc-type"], "refers_to": number(warc.get("warc-refers-to")),
            "payload": payload if warc["warc-type"] == "response" else None,
        }


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest ``page_id`` with the same payload, if that is another page.

    Payloads under ``min_bytes`` are always stored. So are pages without an id, and rows
    that repeat the first page.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.where("page_id is not null").select("page_id", F.octet_length(payload).alias("n"), F.sha1(payload).alias("sha"))
    keyed = cut_lineage(keyed.where(F.col("n") >= min_bytes))
    first = keyed.groupBy("sha").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    later = (
        keyed.join(first.where("last > refers_to"), "sha").where("page_id > refers_to")
        .select("page_id", "sha", "refers_to").distinct()
    )
    rows, own = set_aside(pages.drop("refers_to"), ("page_id", "html"))
    return rows.withColumn("sha", F.sha1(payload)).join(later, ["page_id", "sha"], "left").select(*own, "refers_to")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) as archives below ``folder``; returns their paths.

    ``folder`` must be in a store that all executors reach. Every attempt of a task
    writes files of its own, and only those of attempts that succeeded are in the result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        out, name = None, ""
        for batch in batches:
            for page_id, url, html, refers_to in zip(*[batch.column(c) for c in ("page_id", "url", "html", "refers_to")]):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(posixpath.join(root, name), compression=None)
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                out.write(gzip.compress(record(page_id.as_py(), url.as_py(), payload, refers_to.as_py()), 5, mtime=0))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return cut_lineage(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "archive string"))


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the named archives below ``folder``, one task per few archives."""
    kind = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    kind += ", payload binary" if payloads else ""
    names = [x.split()[0] for x in kind.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(posixpath.join(root, name), compression=None) as stream:
                    for row in read_records(stream):
                        rows.append({n: row[n] for n in names})
                        held += len(row["payload"] or b"") if payloads else 100
                        if held >= 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], types[x.split()[1]]) for x in kind.split(", ")])
    return archives.mapInArrow(read, kind)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, then list the records found in the archives."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    folder = scratch_path(spark, "warc")
    return read_archives(write_archives(find_revisits(pages), folder), folder, payloads=False)
