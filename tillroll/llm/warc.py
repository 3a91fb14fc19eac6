"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so that a
record can be read without the rest of its file. Pages with the same payload
share one response; the others are revisits of it.

The index sorts captures by host in reverse and path (``org,example)/a``) and
compresses them in blocks. A sparse directory holds the first and last key of
each block. A lookup finds the block by its keys, searches inside it by
bisection and then reads the one range of the archive it needs.

Archives are opened through pyarrow, so the folder may lie in any store that it
knows. Each attempt of a task writes a file of its own; only files named by
finished tasks are in the index.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.url_filter import host_and_path
from tillroll.session import materialize, new_work_dir

#: Captures in a block of the index.
BLOCK = 3000
#: Bytes of an archive that are read in one go.
STRETCH = 32 << 20
_END = b"\r\n"


def capture_key(url: Column) -> Column:
    """The host with its parts in reverse, then the rest of the address; the whole url if it has no host."""
    host, _ = host_and_path(url)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.when(host != "", key).otherwise(F.coalesce(url, F.lit("")))


def _record(page: dict, date: str) -> bytes:
    """One compressed record; a revisit keeps the length in its HTTP header and the digest, but no payload."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = _END.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload), _END])
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    address = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Target-URI: {address}",
            f"WARC-Date: {date}", f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{page['refers_to']}>")
    return gzip.compress("\r\n".join(head).encode() + 2 * _END + block + 2 * _END, 5, mtime=0)


def read_record(data: bytes) -> dict:
    """The parts of a compressed record; numbers of pages are text here."""
    head, _, rest = gzip.decompress(data).partition(2 * _END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(2 * _END)
    size = int(http.rpartition(b"Content-Length: ")[2])
    page = lambda name: fields[name][len("<urn:page:"):-1] or None if name in fields else None
    return {"page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": payload}


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Writes each row of ``pages`` (page_id, url, html) to WARC files in ``folder`` and returns the index.

    Null html is an empty payload. Of equal payloads that of the largest
    page_id is the response; repeated rows of it are responses too, and pages
    without an id are revisits if another page has one.
    """
    payload = F.sha2(F.coalesce("html", F.lit("")), 256)
    shared = materialize(pages.groupBy(payload.alias("same")).agg(F.count("*").alias("n"), F.max("page_id").alias("kept")).where(
        "n > 1 and kept is not null"), "shared_payloads")
    rows = pages.join(shared, payload == F.col("same"), "left").select(
        "page_id", "url", "html", capture_key(F.col("url")).alias("key"),
        F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("kept")), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                places = []
                for page in batch.to_pylist():
                    record = _record(page, date)
                    out.write(record)
                    places.append((page["key"], name, at, len(record)))
                    at += len(record)
                if places:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*places)], ["key", "file", "start", "length"])

    captures = materialize(rows.mapInArrow(write, "key string, file string, start long, length long"), "captures")
    return index_captures(captures)


def index_captures(captures: DataFrame) -> DataFrame:
    """Sorted, compressed blocks of captures with their directory (first, last), written once."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = []

        def pack(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([rows[0][0]]), pa.array([rows[-1][0]]), pa.array([zlib.compress(json.dumps(rows).encode())])],
                ["first", "last", "block"])

        for batch in batches:
            held += map(list, zip(*(c.to_pylist() for c in batch.columns)))
            while len(held) >= BLOCK:
                yield pack(held[:BLOCK])
                held = held[BLOCK:]
        if held:
            yield pack(held)

    ordered = captures.repartitionByRange("key", "file", "start").sortWithinPartitions("key", "file", "start")
    return materialize(ordered.mapInArrow(blocks, "first string, last string, block binary"), "capture_index")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")


def _read_ranges(captures: DataFrame, folder: str, id_type: str) -> DataFrame:
    """Reads the records at (file, start, length)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        name, source = None, None
        for batch in batches:
            found = []
            for place in batch.to_pylist():
                if place["file"] != name:
                    name = place["file"]
                    source = store.open_input_file(f"{root}/{name}")
                found.append(read_record(source.read_at(place["length"], place["start"])))
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload", pa.binary())])
    text = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    return captures.mapInArrow(read, text).withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def read_archive(index: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """All records that the index names; a task reads stretches of up to ``STRETCH`` bytes from front to back."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in list(zip(*json.loads(zlib.decompress(block.as_py()))))[1:]], ["file", "start", "length"])

    places = index.select("block").mapInArrow(entries, "file string, start long, length long")
    # The places are tiny beside their records, so the number of tasks is given rather than left to their size.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = places.repartition(tasks, "file", F.floor(F.col("start") / STRETCH))
    return _read_ranges(spread.sortWithinPartitions("file", "start"), folder, id_type)


def look_up(index: DataFrame, folder: str, key: str, id_type: str = "long") -> DataFrame:
    """The records captured under ``key`` (see ``capture_key``)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column("block"):
                rows = json.loads(zlib.decompress(block.as_py()))
                low, high = (side(rows, key, key=lambda r: r[0]) for side in (bisect.bisect_left, bisect.bisect_right))
                if low < high:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in list(zip(*rows[low:high]))[1:]], ["file", "start", "length"])

    blocks = index.where((F.col("first") <= key) & (F.col("last") >= key)).select("block")
    return _read_ranges(blocks.mapInArrow(search, "file string, start long, length long"), folder, id_type)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back through their index and reports each record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = new_work_dir(spark, "archive")
    index = write_archive(pages, folder)
    return read_archive(index, folder, pages.schema["page_id"].dataType.simpleString()).drop("url", "payload")
