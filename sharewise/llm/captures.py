"""WARC archives of captured pages, and their captures in order of URL and time.

* Every task writes its pages as gzipped WARC records, one archive per gigabyte.
  Of pages with equal payloads the one with the least id becomes a response; the
  others revisit it and keep only their headers.
* Each archive is read back by one task, which checks the digests and gives a
  run of captures sorted by URL key, time and page id.
* Spark deals the runs to ranges of keys, and a loser tree merges the pieces of
  runs in each range.  No range holds a site or a URL as a whole if that is large.

A null page has an empty payload; a null URL has an empty key.  Repeated rows
are captures of their own, all of the same type.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharewise.llm.shared_files import new_file, open_stream
from sharewise.llm.tables import new_folder, read, saved

ARCHIVE_BYTES = 1 << 30
#: Captures in one key range, on average.
RANGE = 50_000

CAPTURE = pa.schema(
    [
        ("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("archive", pa.string()), ("record_offset", pa.int64()),
    ]
)
CAPTURE_COLUMNS = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, archive string, record_offset long"
)


def url_key(url: str | None) -> str:
    """The URL with its host's labels turned round, so that a domain's pages sort together."""
    match = re.match(r"[A-Za-z][\w+.-]*://(?:www\d*\.)?([^/?#:]*)(?::\d+)?([^#]*)", url or "")
    if not match:
        return url or ""
    return ",".join(reversed(match[1].lower().split("."))) + ")" + (match[2] or "/")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first is not None and first != page_id
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: <urn:page:{first}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, captured_at: datetime) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives below ``folder``; the archives' names."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    copied = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("pages"), F.min("page_id").alias("first")).where("pages > 1")
    rows = rows.join(saved(copied.select("digest", "first"), "copied-pages"), "digest", "left")
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, names = TaskContext.get().partitionId(), []
        records = (row for batch in batches for row in zip(*(batch.column(i) for i in range(5))))
        row = next(records, None)
        while row is not None:
            names.append(f"{folder}/pages-{part:06d}-{len(names):03d}.warc.gz")
            size = 0
            with new_file(names[-1]) as archive:
                while row is not None and size < ARCHIVE_BYTES:
                    page_id, url, html, digest, first = (value.as_py() for value in row)
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    size += archive.write(_record(page_id, url, html.encode(), digest, first, date))
                    row = next(records, None)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    return saved(rows.select("page_id", "url", "html", "digest", "first").mapInArrow(write, "archive string"), "archives")


def _members(archive: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member of a stream."""
    data, start = b"", 0
    while True:
        unpack, parts, used = zlib.decompressobj(31), [], 0
        while not unpack.eof:
            data = data or archive.read(1 << 20)
            if not data:
                if used:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(unpack.decompress(data))
            used += len(data) - len(unpack.unused_data)
            data = unpack.unused_data
        yield start, b"".join(parts)
        start += used


def read_archive(name: str) -> list[dict]:
    """The captures in an archive, sorted by URL key, time and page id."""

    def page(uri: str) -> int | None:
        number = uri.removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    found = []
    with open_stream(name) as archive:
        for offset, content in _members(archive):
            head, _, block = content.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
            size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            kind = fields["WARC-Type"]
            if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
                raise ValueError(f"{name}: the record at {offset} is damaged")
            found.append(
                {
                    "url_key": url_key(fields["WARC-Target-URI"]), "captured_at": fields["WARC-Date"],
                    "page_id": page(fields["WARC-Record-ID"]), "payload_bytes": size, "payload_digest": digest,
                    "record_type": kind, "refers_to": page(fields["WARC-Refers-To"]) if kind == "revisit" else None,
                    "archive": name, "record_offset": offset,
                }
            )
    return sorted(found, key=capture_order)


def capture_order(capture: dict) -> tuple:
    page_id = capture["page_id"]
    return capture["url_key"], capture["captured_at"], -1 if page_id is None else page_id, capture["record_offset"]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from leaf to root."""
    k = max(1, len(runs))
    feeds = [iter(run) for run in runs] or [iter(())]
    heads = [next(feed, None) for feed in feeds]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(feeds[best], None)
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def capture_runs(archives: DataFrame) -> DataFrame:
    """The captures of each archive as a sorted run, written once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                yield from pa.Table.from_pylist(read_archive(name), CAPTURE).to_batches(max_chunksize=10_000)

    number = max(1, archives.count())
    return saved(archives.repartition(number).mapInArrow(index, CAPTURE_COLUMNS), "capture-runs")


def capture_history(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page id; ``key_range`` numbers the ranges in that order."""
    ranges = 1 + runs.count() // RANGE
    page_id = F.coalesce("page_id", F.lit(-1))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_range, found = TaskContext.get().partitionId(), []
        for row in (row for batch in batches for row in batch.to_pylist()):
            # The pieces of runs come one after the other, each in its own order.
            if not found or capture_order(row) < capture_order(found[-1][-1]):
                found.append([])
            found[-1].append(row)
        ordered = merge_runs([[(*capture_order(row), i, j) for j, row in enumerate(run)] for i, run in enumerate(found)])
        merged = pa.Table.from_pylist([found[i][j] for *_, i, j in ordered], CAPTURE)
        yield from merged.add_column(0, "key_range", pa.array([key_range] * len(merged), pa.int64())).to_batches()

    dealt = runs.repartitionByRange(ranges, "url_key", "captured_at", page_id, "record_offset", "archive")
    return dealt.mapInArrow(merge, f"key_range long, {CAPTURE_COLUMNS}")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page of a data folder below the checkpoint folder, and read the captures back."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    archives = write_archives(pages, new_folder(spark, "warc"), datetime(2026, 1, 1))
    return capture_history(capture_runs(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "key_range"
    )
