"""WARC archives with a two-level capture index.

``write_archives`` stores one gzip member per page.  A payload that an earlier
page has as well becomes a short revisit record.  ``write_index`` sorts the captures
by URL key, with the host reversed so that a site's pages lie together, into
compressed blocks; each index file ends with a sparse directory of its blocks.  A
lookup searches the list of files, then one file's directory, then one block, each
by bisection, and reads only the byte range of the record it wants.

Archives and index are written by Spark tasks to any store that ``pyarrow.fs`` opens.
A file's name is unique to the attempt that wrote it, and only files named in the
written tables count, so a repeated task does no harm.

Defined results for unusual rows: a null page has an empty payload; a null URL has
an empty key; a page without an id is stored without one; repeated rows are stored
one by one; an empty table gives an empty archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

#: Smaller payloads are stored again: a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
#: Captures in one block of the index; bytes after which a task begins a new archive;
#: bytes fetched at once when neighbouring records are wanted.
BLOCK_ENTRIES = 1000
ARCHIVE_BYTES = 1 << 30
FETCH_BYTES = 4 << 20

_CAPTURES = "url_key string, page_id long, file string, offset long, length long"
_FILES = "first_key string, first_id long, file string, offset long, length long"
_RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
#: Sorts before every page id; stands for a page without one.
_NO_ID = -(1 << 63)


def url_key(url: str | None) -> str:
    """The URL with its host reversed and lower-cased: ``com,example,www)/path?query``."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    if not host:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, captured_at: str) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP headers only."""
    name = lambda i: f"<urn:page:{'none' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url or ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = name(refers_to)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict:
    """A record read back; the length of a revisited payload comes from its HTTP headers."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if name in (None, "<urn:page:none>") else int(name[len("<urn:page:") : -1])
    revisit = fields["WARC-Type"] == "revisit"
    size = re.search(rb"Content-Length: (\d+)", http)
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(size[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][len("sha256:") :]
        if revisit
        else hashlib.sha256(payload).hexdigest(),
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives ``pages`` (page_id, url, html) in ``folder``; returns where each capture lies.

    Of pages with equal payloads the one with the smallest id is stored in full.
    Only digests are compared across the cluster, never the pages themselves.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = materialize(
        pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")), "digests"
    ).where(F.col("size") >= MIN_REVISIT_BYTES)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    revisits = materialize(
        digests.join(first.where("n > 1"), "digest")
        .where("page_id <> refers_to")
        .select(F.col("page_id").alias("_page"), "refers_to")
        .distinct(),
        "revisits",
    )
    rows = pages.select("page_id", "url", payload.alias("payload")).join(
        revisits, F.col("page_id") == F.col("_page"), "left"
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open_folder(folder)
        store.create_dir(root)
        out, file, at = None, "", 0
        for batch in batches:
            found = []
            for page_id, url, body, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    file, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{file}", compression=None)
                member = _record(page_id, url, body, hashlib.sha256(body).hexdigest(), refers_to, captured_at)
                out.write(member)
                found.append((url_key(url), _NO_ID if page_id is None else page_id, file, at, len(member)))
                at += len(member)
            yield pd.DataFrame(found, columns=["url_key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    spread = rows.select("page_id", "url", "payload", F.col("refers_to").cast("string"))
    return materialize(spread.mapInPandas(write, _CAPTURES), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sorts captures into compressed blocks; returns one row per index file, with its first key."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open_folder(folder)
        store.create_dir(root)
        file, at, directory, held, out = f"{uuid.uuid4().hex}.idx", 0, [], [], None
        for batch in _ended(batches):
            held += [] if batch is None else batch.values.tolist()
            while held and (len(held) >= BLOCK_ENTRIES or batch is None):
                block, held = held[:BLOCK_ENTRIES], held[BLOCK_ENTRIES:]
                out = out or store.open_output_stream(f"{root}/{file}", compression=None)
                packed = gzip.compress(json.dumps(block).encode(), 6, mtime=0)
                directory.append([*block[0][:2], at, len(packed)])
                at += out.write(packed)
        if out is not None:
            tail = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(tail)
            out.close()
            yield pd.DataFrame(
                [(*directory[0][:2], file, at, len(tail))], columns=["first_key", "first_id", "file", "offset", "length"]
            )

    order = ["url_key", "page_id"]
    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.mapInPandas(write, _FILES), "index-files")


def _ended(batches: Iterator) -> Iterator:
    yield from batches
    yield None


class CaptureIndex:
    """Finds captures by bisection; holds one small row per index file."""

    def __init__(self, folder: str, files: Iterable[tuple]):
        self.folder = folder
        self.files = sorted(tuple(f) for f in files)
        self.read_block = lru_cache(maxsize=4)(self._read)

    def __reduce__(self):
        return CaptureIndex, (self.folder, self.files)

    def _read(self, file: str, offset: int, length: int) -> list:
        store, root = _open_folder(self.folder)
        with store.open_input_file(f"{root}/{file}") as source:
            return json.loads(gzip.decompress(source.read_at(length, offset)))

    def find(self, low: tuple[str, int], high: tuple[str, int]) -> Iterator[list]:
        """All captures with ``low`` <= (URL key, page id) <= ``high``, in order."""
        key = lambda row: tuple(row[:2])
        # A run of equal keys may begin in the file or block before the first that starts with them.
        for file in self.files[max(0, bisect_left(self.files, low, key=key) - 1) : bisect_right(self.files, high, key=key)]:
            blocks = self.read_block(*file[2:])
            for block in blocks[max(0, bisect_left(blocks, low, key=key) - 1) : bisect_right(blocks, high, key=key)]:
                entries = self.read_block(file[2], *block[2:])
                yield from entries[bisect_left(entries, low, key=key) : bisect_right(entries, high, key=key)]

    def captures_of(self, url: str) -> list[list]:
        """All captures of one URL: key, page id, archive, offset and length."""
        return list(self.find((url_key(url), _NO_ID), (url_key(url), (1 << 63) - 1)))


def open_index(folder: str, files: DataFrame) -> CaptureIndex:
    """The index over ``files``; there is one row per task that wrote the index."""
    return CaptureIndex(folder, files.collect())


def locate(wanted: DataFrame, index: CaptureIndex) -> DataFrame:
    """Where each wanted capture (url_key, page_id) lies; sorted, so neighbours share blocks."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = zip(batch["url_key"], batch["page_id"])
            found = [entry for key in keys for entry in index.find(key, key)]
            yield pd.DataFrame(found, columns=["url_key", "page_id", "file", "offset", "length"])

    order = ["url_key", "page_id"]
    ordered = wanted.select(order).distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInPandas(search, _CAPTURES)


def read_records(located: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records at the given places, read in file order; neighbours are fetched together."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open_folder(folder)
        for batch in batches:
            for file, places in batch.groupby("file", sort=False):
                with store.open_input_file(f"{root}/{file}") as source:
                    for run in _runs(list(zip(places["offset"], places["length"]))):
                        start = run[0][0]
                        data = source.read_at(sum(run[-1]) - start, start)
                        found = [parse_record(data[at - start : at - start + size]) for at, size in run]
                        if not with_payload:
                            found = [f | {"payload": None} for f in found]
                        frame = pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})
                        yield frame

    # A stretch of one archive is one unit of work, whatever its size.
    stretch = F.floor(F.col("offset") / (16 * FETCH_BYTES))
    ordered = located.select("file", "offset", "length").repartition("file", stretch)
    return ordered.sortWithinPartitions("file", "offset").mapInPandas(read, _RECORDS)


def _runs(places: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Adjoining records, as many as are fetched at once."""
    run: list[tuple[int, int]] = []
    for at, size in places:
        if run and (at != sum(run[-1]) or at + size - run[0][0] > FETCH_BYTES):
            yield run
            run = []
        run.append((at, size))
    if run:
        yield run
