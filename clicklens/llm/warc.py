"""Web archives (WARC) with a two-level capture index.

Each task writes its pages to one archive of separately compressed records.
Pages with equal payloads of at least MIN_SHARED bytes are stored once: one is
the response, the others revisit it. The index holds one line per record under
its URL with the host reversed ("com,example)/a"), sorted and cut into
compressed blocks; a sparse directory has the first key of each block. A lookup
finds its block by binary search in the directory, its lines by binary search in
the block, and then reads only the record's byte range.

Archives and index go to a folder that all executors share (a local path or any
URI that pyarrow can open). A task that runs again writes a new archive, and the
index only names those of tasks that finished.

Defined results: a NULL page is an empty payload; a NULL URL is the empty key.
Of equal payloads the largest page id responds; rows that repeat that id all do.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import run_folder, ship_package

MIN_SHARED = 1000
BLOCK_LINES = 1000
#: Archived bytes, compressed, for each task that reads them back.
READ_BYTES = 16 << 20
DATE = "2024-01-01T00:00:00Z"
_LEVEL = 1
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def capture_key(url: str | None) -> str:
    """The URL without scheme, host labels in reverse, so that a domain's pages sort together.

    Control characters are percent-encoded: none may sort below the tab that ends a key in an index line.
    """
    _, _, rest = (url or "").rpartition("://")
    host, slash, path = rest.partition("/")
    name, colon, port = host.partition(":")
    labels = ",".join(reversed(name.lower().split(".")))
    return _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", f"{labels}{colon}{port}){slash}{path}") if rest else ""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, responds: int | None) -> bytes:
    """One WARC record. A revisit (``responds`` is set) has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if responds is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if responds is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {DATE}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}", "Content-Type: application/http;msgtype=response"]
    if url:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if responds is not None:
        lines += [f"WARC-Refers-To: <urn:page:{responds}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Header fields of a record and of the HTTP message in it, and the payload."""
    def fields(part: bytes) -> dict[str, str]:
        return {k.lower(): v for k, _, v in (x.partition(": ") for x in part.decode().split("\r\n")[1:])}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _write_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = _open(folder)
    name, at, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
    try:
        for batch in batches:
            keys, places, sizes = [], [], []
            for page_id, url, html, digest, responds in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                data = _gzip(record(page_id, url, (html or "").encode(), digest, responds))
                out.write(data)
                keys.append(capture_key(url))
                places.append(at)
                sizes.append(len(data))
                at += len(data)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), batch.column(0), pa.array([name] * len(keys), pa.string()),
                                              pa.array(places, pa.int64()), pa.array(sizes, pa.int64())], ["key", "page_id", "file", "place", "size"])
    finally:
        if out:
            out.close()


def _line_key(key: str, page_id: int | None) -> bytes:
    """Sorts like (key, page id) as Spark does: NULL first, then by value."""
    return f"{key}\t{'' if page_id is None else format(page_id + 2**63, '020d')}\t".encode()


def _write_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Sorted index lines to compressed blocks; returns the directory."""
    store, root = _open(folder)
    lines = (_line_key(key, page) + f"{file}\t{place}\t{size}".encode() for b in batches for key, page, file, place, size in zip(*(c.to_pylist() for c in b.columns)))
    name, at, rows = f"index-{uuid.uuid4().hex}.gz", 0, []
    numbered = groupby(enumerate(lines), lambda x: x[0] // BLOCK_LINES)
    first = next(numbered, None)
    if first:
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            while first:
                block = [line for _, line in first[1]]
                data = _gzip(b"\n".join(block))
                out.write(data)
                rows.append((block[0], block[-1], name, at, len(data)))
                at += len(data)
                first = next(numbered, None)
        yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)], ["first", "last", "file", "place", "size"])


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write all pages to archives in ``folder``, and their index and its directory beside them."""
    spark = pages.sparkSession
    ship_package(spark)
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("n"))
    shared = (pages.where(F.col("n") >= MIN_SHARED).groupBy("digest").agg(F.max("page_id").alias("top"), F.count("*").alias("copies"))
              .where("copies > 1 AND top IS NOT NULL").select("digest", "top"))
    stored = (pages.join(shared, "digest", "left")
              .select("page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("top")), F.col("top")).alias("responds")))
    stored.mapInArrow(lambda b: _write_records(b, folder), "key string, page_id long, file string, place long, size long").write.parquet(f"{folder}/records")
    lines = spark.read.parquet(f"{folder}/records").repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    (lines.mapInArrow(lambda b: _write_blocks(b, folder), "first binary, last binary, file string, place long, size long")
     .repartition(1).sortWithinPartitions("first").write.parquet(f"{folder}/directory"))


class Index:
    """Lookups by key in one archive folder; keeps the directory and the last block in memory."""

    def __init__(self, folder: str):
        self.store, self.root = _open(folder)
        from pyarrow import parquet
        rows = parquet.read_table(f"{self.root}/directory", filesystem=self.store).sort_by("first").to_pylist()
        self.blocks = rows
        self.last = [r["last"] for r in rows]
        self.files: dict[str, pa.NativeFile] = {}
        self.held: tuple[int, list[bytes]] = (-1, [])

    def read(self, file: str, place: int, size: int) -> bytes:
        if file not in self.files:
            if len(self.files) > 200:
                self.files.popitem()[1].close()
            self.files[file] = self.store.open_input_file(f"{self.root}/{file}")
        self.files[file].seek(place)
        return zlib.decompress(self.files[file].read(size), 31)

    def find(self, prefix: bytes) -> Iterator[bytes]:
        """All records whose index line starts with ``prefix``."""
        at = bisect_left(self.last, prefix)
        while at < len(self.blocks) and self.blocks[at]["first"][:len(prefix)] <= prefix:
            if self.held[0] != at:
                block = self.blocks[at]
                self.held = at, self.read(block["file"], block["place"], block["size"]).split(b"\n")
            lines = self.held[1]
            for line in lines[bisect_left(lines, prefix):bisect_right(lines, prefix, key=lambda x: x[:len(prefix)])]:
                file, place, size = line.decode().rsplit("\t", 3)[1:]
                yield self.read(file, int(place), int(size))
            at += 1


def read_archive(captures: DataFrame, folder: str) -> DataFrame:
    """Look up captures (``url``, ``page_id``) in an archive: one row per record found, with its payload.

    A revisit has no payload of its own; ``payload_bytes`` and ``payload_digest`` are those of the page it refers to.
    """
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        number = lambda x: None if x in (None, "<urn:page:None>") else int(x[10:-1])
        for batch in batches:
            index, out = index or Index(folder), []
            for url, page_id in sorted(zip(*(c.to_pylist() for c in batch.columns)), key=lambda x: _line_key(capture_key(x[0]), x[1])):
                for data in index.find(_line_key(capture_key(url), page_id)):
                    warc, http, payload = parse(data)
                    out.append((number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], int(http["content-length"]),
                                base64.b32decode(warc["warc-payload-digest"][5:]).hex(), number(warc.get("warc-refers-to")),
                                payload.decode() if warc["warc-type"] == "response" else None))
                if len(out) >= 500:
                    yield _rows(out)
                    out = []
            yield _rows(out)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()]
        names = [x.split()[0] for x in schema.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    ship_package(captures.sparkSession)
    wanted = captures.select("url", F.col("page_id").cast("long")).distinct()
    host = F.reverse(F.split(F.regexp_extract("url", "^(?:.*://)?([^/]*)", 1), r"\."))
    path = captures.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    stored = path.getFileSystem(captures.sparkSession.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return wanted.repartitionByRange(stored // READ_BYTES + 1, host, "url", "page_id").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look every one up again, and report how it is stored."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    folder = run_folder(spark, "web-archive")
    write_archive(pages, folder)
    found = read_archive(pages, folder)
    digest = F.when(F.col("record_type") == "response", F.sha1(F.col("payload").cast("binary"))).otherwise(F.col("payload_digest"))
    return found.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
