"""Web archives in WARC files with a two-level capture index.

Archives hold one compressed record per capture. Their index sorts captures by reversed-host
URL keys ("com,example)/page"), so that a site's captures lie together, and stores them in
compressed blocks. A sparse directory with the first key of each block is small enough for
every task: a binary search in it names the blocks that can hold a URL, only these are
unpacked, and each capture found is read by its byte range.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.exact_dedup import row_key
from dayloom.llm.scratch import Scratch
from dayloom.sources.tables import read_table

#: Payloads of at least this many bytes are stored once; later copies become revisits.
MIN_REVISIT_BYTES = 0
ARCHIVE_BYTES = 1 << 30
#: A block holds this many captures, or more where the directory would exceed its limit.
BLOCK_CAPTURES = 2000
DIRECTORY_BLOCKS = 1 << 16
#: The date written where a capture has none of its own.
UNDATED = "1970-01-01T00:00:00Z"

ENTRY = "key string, file string, offset long, length long"
RECORD = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, payload binary"
)


def url_key(url: Column) -> Column:
    """The URL with its host reversed and lower-cased and without scheme and fragment.

    Text that is no URL keeps its form after a ")", and a null URL has the key ")".
    """
    site = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, site, 1))
    name = F.array_join(F.reverse(F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")), ",")
    port = F.regexp_extract(host, r":\d+$", 0)
    return F.concat(name, port, F.lit(")"), F.regexp_replace(F.regexp_replace(url, site, ""), "#.*$", ""))


def _record(row: dict) -> bytes:
    """One WARC record. A revisit keeps the HTTP head, whose length is that of the payload."""
    payload = (row["payload"] or "").encode()
    revisit = row["original"]
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (b"" if revisit else payload)
    name = lambda page_id: f"<urn:capture:{'' if page_id is None else page_id}>"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(row['page_id'])}",
        f"WARC-Date: {UNDATED}",
        f"WARC-Target-URI: {json.dumps(row['url'])[1:-1]}" if row["url"] is not None else None,
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        f"WARC-Refers-To: {name(revisit['page_id'])}" if revisit else None,
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(x for x in lines if x is not None).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """The fields of ``RECORD`` from one record's bytes."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0])
    number = lambda field: int(x) if (x := fields[field][len("<urn:capture:") : -1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    url = fields.get("WARC-Target-URI")
    return (
        number("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
        number("WARC-Refers-To") if revisit else None, None if url is None else json.loads(f'"{url}"'),
        None if revisit else payload,
    )


def _write(folder: str):
    """Write a partition's captures to archives of its own and say where each record is.

    Every attempt at a task writes files with new names, and the index names only those of
    the attempt that ended, so a lost executor leaves no wrong record.
    """
    names = [field.split()[0] for field in ENTRY.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, file, offset = None, None, 0
        for batch in batches:
            entries = []
            for row in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    file, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{file}", compression=None)
                record = gzip.compress(_record(row), 1, mtime=0)
                out.write(record)
                entries.append((row["key"], file, offset, len(record)))
                offset += len(record)
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], names=names)
        if out is not None:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, payload) below ``folder``; returns the captures' places.

    Of equal payloads the one with the largest page_id is a response and the others revisit
    it; of rows that repeat that page_id too, one is the response. A null payload is empty.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    text = F.coalesce("payload", F.lit(""))
    # Rows are named by their content: a table may be dealt out anew each time it is read.
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "payload", url_key(F.col("url")).alias("key"),
        F.sha1(F.encode(text, "UTF-8")).alias("digest"), row_key(pages).alias("row"), F.octet_length(text).alias("size"),
    )
    repeats = captures.filter(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest", "page_id", "row").agg(F.count("*").alias("repeats"))
    originals = (
        repeats.groupBy("digest")
        .agg(F.max(F.struct("page_id", "row", "repeats")).alias("original"), F.sum("repeats").alias("copies"))
        .filter("copies > 1")
        .select("digest", "original")
    )
    originals = Scratch(pages.sparkSession, "captures").save(originals, "originals")
    joined = captures.join(originals, "digest", "left")
    own = F.coalesce(F.col("original.row") == F.col("row"), F.lit(False))
    rows = joined.withColumn("original", F.when(~own, F.col("original")))
    if not originals.filter("original.repeats > 1").isEmpty():
        # Originals that repeat in every column: one of them is the response, the others revisit it.
        repeated = own & (F.col("original.repeats") > 1)
        single = joined.filter(repeated).dropDuplicates(["digest"]).withColumn("nth", F.explode(F.sequence(F.lit(1), "original.repeats")))
        single = single.withColumn("original", F.when(F.col("nth") > 1, F.col("original"))).drop("nth")
        rows = joined.filter(~F.coalesce(repeated, F.lit(False))).withColumn("original", F.when(~own, F.col("original"))).union(single)
    return rows.select("key", "page_id", "url", "payload", "digest", "original").mapInArrow(_write(folder), ENTRY)


def _pack_blocks(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(entries: list) -> pa.RecordBatch:
            content = zlib.compress("\n".join(map(json.dumps, entries)).encode())
            values = [uuid.uuid4().hex, entries[0][0], entries[-1][0], content]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["block", "first", "last", "content"])

        left: list = []
        for batch in batches:
            left += zip(*(column.to_pylist() for column in batch.columns))
            while len(left) >= size:
                yield block(left[:size])
                left = left[size:]
        if left:
            yield block(left)

    return run


class CaptureIndex:
    """Sorted captures in compressed blocks, and the directory of the blocks' key ranges."""

    def __init__(self, entries: DataFrame, folder: str, scratch: Scratch):
        self.folder = folder
        size = max(BLOCK_CAPTURES, -(-entries.count() // DIRECTORY_BLOCKS))
        ordered = entries.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
        packed = ordered.mapInArrow(_pack_blocks(size), "block string, first string, last string, content binary")
        self.blocks = scratch.save(packed, "blocks")
        ranges = self.blocks.select("first", "last", "block").collect()
        self.directory = sorted((r["first"].encode(), r["last"].encode(), r["block"]) for r in ranges)

    def _search(self):
        directory = self.directory
        firsts, lasts = [d[0] for d in directory], [d[1] for d in directory]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = set()
                for key in batch.column("key").to_pylist():
                    key = key.encode()
                    found.update(range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key)))
                yield pa.RecordBatch.from_arrays([pa.array([directory[i][2] for i in found], pa.string())], names=["block"])

        return run

    def find(self, urls: DataFrame) -> DataFrame:
        """The places of all captures of ``urls`` (url); a URL asked for twice counts once."""
        keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
        blocks = keys.mapInArrow(self._search(), "block string").distinct()
        return self.blocks.join(blocks, "block", "left_semi").select("content").mapInArrow(_unpack, ENTRY).join(
            keys, "key", "left_semi"
        )

    def read(self, places: DataFrame) -> DataFrame:
        """The records at ``places``, each read by its byte range, in file order."""
        ordered = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
        return ordered.select("file", "offset", "length").mapInArrow(_read(self.folder), RECORD)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in ENTRY.split(", ")]
    for batch in batches:
        for content in batch.column("content"):
            entries = [json.loads(line) for line in zlib.decompress(content.as_py()).decode().split("\n")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*entries)], names=names)


def _read(folder: str):
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            places = list(zip(*(column.to_pylist() for column in batch.columns)))
            for i in range(0, len(places), 500):
                records = []
                for file, offset, length in places[i : i + 500]:
                    if file != name:
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    records.append(parse_record(gzip.decompress(source.read_at(length, offset))))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names=names)

    return run


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, index the archives, and look all page URLs up and read them back."""
    scratch = Scratch(spark, "warc")
    pages = read_table(spark, data_dir, "pages").withColumnRenamed("html", "payload")
    folder = scratch.path("archives")
    entries = scratch.save(write_archives(pages, folder), "entries")
    index = CaptureIndex(entries, folder, scratch)
    records = index.read(index.find(pages.select("url")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
