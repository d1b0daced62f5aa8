"""WARC archives with a two-level capture index.

Archives hold one compressed record per capture, so each can be read by its place
alone.  Index lines are sorted by the URL with its host reversed, and stored in
compressed blocks.  Every index file ends with a sparse directory: the first key of
each block.  A search finds the file, then the block, then the line, each by binary
search, and then reads one range of an archive.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from hashlib import sha1
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.staging import staged

#: A new archive begins beyond this size; blocks of the index have so many lines.
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 2_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_url = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", re.I).match


class CaptureIndex(NamedTuple):
    """The index files and their first keys, both in the order of the keys; as many as the index had partitions."""

    lows: list[str]
    files: list[str]


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a domain's captures lie together, in printable characters."""
    match = _url(url or "")
    if not match:
        return quote(url or "", safe="/?=&%:;,+~()!*'$@")
    host = ",".join(reversed(match[1].lower().split(".")))
    return quote(f"{host}{match[2] or ''}){match[3] or '/'}", safe="/?=&%:;,+~()!*'$@")


def capture_key(url: str | None, page_id: int | None) -> str:
    """The key of one capture; ids are padded so that they sort as numbers."""
    return f"{url_key(url)} {'' if page_id is None else format(page_id + (1 << 63), '020d')} "


def _open(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given, as one gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="/?=&%:;,+~()!*'$@#[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _write_archives(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    out = name = None
    at = 0
    for batch in batches:
        rows = []
        for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
            if out is None or at > ARCHIVE_BYTES:
                if out:
                    out.close()
                # A repeated task writes new files; the index only names those of the attempt that counted.
                name, at = f"{uuid4().hex}.warc.gz", 0
                system, path = _open(folder)
                system.create_dir(path)
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            record = make_record(page_id, url, (html or "").encode(), refers_to, date)
            out.write(record)
            rows.append((capture_key(url, page_id), name, at, len(record)))
            at += len(record)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["key", "file", "start", "size"])
    if out:
        out.close()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for each page to archives in ``folder``, and return their places.

    ``pages`` has page_id, url and html; a null page is an empty payload.  Of pages
    with equal payloads of at least ``min_bytes`` bytes, the one with the smallest page_id is stored
    as response, and so are rows that repeat its id.  The others become revisits that
    refer to it.  A page without an id is never referred to.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    small = rows.where(F.octet_length("html") >= min_bytes).select("page_id", "digest").where("page_id is not null")
    first = small.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to <> last").select("digest", "refers_to")
    revisits = small.distinct().join(first, "digest").where("page_id <> refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to").mapInArrow(
        partial(_write_archives, folder=folder, date=date), "key string, file string, start long, size long"), "captures")


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    directory, lines, out, at, name = [], [], None, 0, f"{uuid4().hex}.index"

    def end_block() -> None:
        nonlocal at, lines
        data = zlib.compress("\n".join(f"{key}{file} {start} {size}" for key, file, start, size in lines).encode())
        out.write(data)
        directory.append(f"{lines[0][0]}{at} {len(data)}")
        at, lines = at + len(data), []

    for batch in batches:
        for line in zip(*(batch.column(c).to_pylist() for c in ("key", "file", "start", "size"))):
            if out is None:
                system, path = _open(folder)
                system.create_dir(path)
                out = system.open_output_stream(f"{path}/{name}", compression=None)
            lines.append(line)
            if len(lines) == BLOCK_LINES:
                end_block()
    if out:
        if lines:
            end_block()
        data = zlib.compress("\n".join(directory).encode())
        out.write(data + len(data).to_bytes(8, "little"))
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([directory[0].rsplit(" ", 2)[0] + " "]), pa.array([name])], names=["low", "file"])


def write_index(captures: DataFrame, folder: str) -> CaptureIndex:
    """Sort the captures by key and write them to index files in ``folder``."""
    count = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(count, "key").sortWithinPartitions("key", "file", "start")
    files = sorted(staged(ordered.mapInArrow(partial(_write_index, folder=folder), "low string, file string"), "index_files").collect())
    return CaptureIndex([r["low"] for r in files], [r["file"] for r in files])


class CaptureReader:
    """Searches the index and reads records; remembers the last blocks and archives it used."""

    def __init__(self, folder: str, index: CaptureIndex):
        self.system, self.path = _open(folder)
        self.index = index
        self.directory = lru_cache(4)(self._directory)
        self.block = lru_cache(8)(self._block)
        self.archive = lru_cache(64)(lambda name: self.system.open_input_file(f"{self.path}/{name}"))

    def _directory(self, part: int) -> tuple[list[str], list[tuple[int, int]]]:
        """First keys and places of the blocks of one index file."""
        with self.system.open_input_file(f"{self.path}/{self.index.files[part]}") as file:
            end = file.size() - 8
            size = int.from_bytes(file.read_at(8, end), "little")
            rows = [line.rsplit(" ", 2) for line in zlib.decompress(file.read_at(size, end - size)).decode().split("\n")]
        return [f"{key} " for key, _, _ in rows], [(int(a), int(n)) for _, a, n in rows]

    def _block(self, part: int, number: int) -> list[str]:
        start, size = self.directory(part)[1][number]
        with self.system.open_input_file(f"{self.path}/{self.index.files[part]}") as file:
            return zlib.decompress(file.read_at(size, start)).decode().split("\n")

    def find(self, prefix: str) -> Iterator[tuple[str, int, int]]:
        """Archive, start and size of every capture whose key begins with ``prefix``."""
        # The first match may lie in the last file, and block, that begins before the prefix.
        for part in range(max(0, bisect_left(self.index.lows, prefix) - 1), len(self.index.lows)):
            keys = self.directory(part)[0]
            for number in range(max(0, bisect_left(keys, prefix) - 1), len(keys)):
                lines = self.block(part, number)
                for line in lines[bisect_left(lines, prefix):]:
                    if not line.startswith(prefix):
                        return
                    _, file, start, size = line.rsplit(" ", 3)
                    yield file, int(start), int(size)

    def read(self, file: str, start: int, size: int) -> tuple[dict[str, str], dict[str, str], bytes]:
        return parse_record(self.archive(file).read_at(size, start))


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch], folder: str, index) -> Iterator[pa.RecordBatch]:
    reader = CaptureReader(folder, index.value)
    for batch in batches:
        keys = batch.column("key").to_pylist()
        for first in range(0, len(keys), 200):
            rows = []
            for key in keys[first:first + 200]:
                for place in reader.find(key):
                    warc, http, payload = reader.read(*place)
                    # Responses are measured by the payload read back, revisits by what they say of it.
                    content = (len(payload), payload_digest(payload), payload) if warc["WARC-Type"] == "response" else \
                        (int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), None)
                    rows.append((_number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"], _number(warc.get("WARC-Refers-To")), *content))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("page_id").to_pylist() if "page_id" in batch.schema.names else None
        urls = batch.column("url").to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([capture_key(u, i) for u, i in zip(urls, ids)] if ids else [f"{url_key(u)} " for u in urls], pa.string())], names=["key"])


def read_captures(wanted: DataFrame, folder: str, index: CaptureIndex) -> DataFrame:
    """Find and read captures: all of each url, or single ones if ``wanted`` also has page_id.

    Result: page_id, url, record_type (response or revisit), refers_to, payload_bytes,
    payload_digest (SHA-1 in base32) and payload, which revisits don't store.  Wanted rows
    that repeat are read once; those without a capture give no row.
    """
    columns = [c for c in ("url", "page_id") if c in wanted.columns]
    count = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = wanted.select(*columns).mapInArrow(_keys, "key string").distinct().repartitionByRange(count, "key").sortWithinPartitions("key")
    return keys.mapInArrow(partial(_read, folder=folder, index=wanted.sparkSession.sparkContext.broadcast(index)),
                           "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
