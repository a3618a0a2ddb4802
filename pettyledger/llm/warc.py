"""Deterministic WARC archives of pages, and their reader.

Records are sorted by page id and cut into shards, each a range of ids. One task writes a shard: it
starts a new file when the current one reaches a compressed size. Every file is written under a
temporary name and renamed when complete, and a manifest, written last, lists the files and their
digests. Names and bytes depend only on the pages and the settings, so a task that runs again after
a lost executor replaces its files with equal ones.

Of records with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the largest page id
holds the payload; the others are revisit records that refer to it. A null payload is empty. Rows
with a null page id form a shard of their own; an empty table gives a manifest without files.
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

from pettyledger.session import new_output_dir

LEAST_SHARED_BYTES = 1000
SHARD_BYTES = 16 << 20  # of payloads in a shard, on average
FILE_BYTES = 8 << 20  # compressed size at which a new file begins
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = ("file string, shard bigint, first_id bigint, last_id bigint, n_records bigint, n_bytes bigint, "
            "sha256 string")


def _base32(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _record_id(page_id: int | None, payload_digest: bytes) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{payload_digest.hex()}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with new headers and digests; ``refers_to`` makes it a revisit."""
    digest = hashlib.sha1(payload).digest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    if refers_to is None:
        block += payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{page_id}")
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": _record_id(page_id, digest), "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": _base32(digest),
        "WARC-Block-Digest": _base32(hashlib.sha1(block).digest()), "Page-ID": "" if page_id is None else page_id,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to, digest),
                    "Refers-To-Page-ID": refers_to}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


class _ShardFile:
    """A file of one shard under its temporary name, with what the manifest says of it."""

    def __init__(self, folder: str, shard: int, number: int):
        self.store, root = fs.FileSystem.from_uri(folder)
        self.name = f"pages-{shard:08d}-{number:04d}.warc.gz"
        self.path, self.shard, self.number = f"{root}/{self.name}", shard, number
        self.temporary = f"{root}/.{self.name}.{uuid.uuid4().hex}"
        self.stream = self.store.open_output_stream(self.temporary, compression=None)
        self.digest, self.size, self.ids = hashlib.sha256(), 0, []

    def add(self, page_id: int | None, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip member for each record
        packed = packer.compress(record) + packer.flush()
        self.stream.write(packed)
        self.digest.update(packed)
        self.size += len(packed)
        self.ids = [self.ids[0] if self.ids else page_id, page_id, self.ids[2] + 1 if self.ids else 1]

    def commit(self) -> pa.RecordBatch:
        self.stream.close()
        self.store.move(self.temporary, self.path)
        row = [self.name, self.shard, *self.ids, self.size, self.digest.hexdigest()]
        names = ["file", "shard", "first_id", "last_id", "n_records", "n_bytes", "sha256"]
        return pa.RecordBatch.from_arrays(
            [pa.array([v], pa.string() if n in ("file", "sha256") else pa.int64())
             for n, v in zip(names, row, strict=True)], names)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES,
                   file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) to WARC files and a manifest in a new shared folder."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    digests = pages.select("page_id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest"))
    shared = digests.where(F.col("size") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    kept = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = shared.join(kept, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to")
    low, high, total = digests.agg(F.min("page_id"), F.max("page_id"), F.sum("size")).first()
    ids_in_shard = max(1, -(-((high or 0) - (low or 0) + 1) // max(1, -(-(total or 0) // shard_bytes))))
    # Payloads move once: the marks of revisits travel with the pages, each just before the rows it is for.
    # A page id may repeat with other payloads, so the digest decides too.
    marks = revisits.distinct().select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "refers_to")
    rows = pages.withColumns({"digest": F.sha1("payload"), "refers_to": F.lit(None).cast("long")}).unionByName(marks)
    shard = F.coalesce(F.floor((F.col("page_id") - F.lit(low)) / ids_in_shard), F.lit(-1))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, marked, original = None, None, None
        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to", "shard")]
            for row in zip(*columns, strict=True):
                page_id, url, payload, digest, refers_to, shard = (value.as_py() for value in row)
                if refers_to is not None:
                    marked, original = (page_id, digest), refers_to
                    continue
                if current is None or current.shard != shard or current.size >= file_bytes:
                    number = current.number + 1 if current and current.shard == shard else 0
                    if current:
                        yield current.commit()
                    current = _ShardFile(folder, shard, number)
                current.add(page_id, warc_record(
                    page_id, url, payload, original if marked == (page_id, digest) else None, date))
        if current:
            yield current.commit()

    ordered = rows.withColumn("shard", shard).repartition("shard").sortWithinPartitions(
        "shard", "page_id", "digest", F.desc_nulls_last("refers_to"), "url")
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def parsed_records(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a file, one gzip member at a time."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not rest and not (rest := stream.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data if unpacker.eof else b""
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, body[:int(headers["Content-Length"])]


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all files in the manifest; a response's payload is checked against its digest.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest (SHA-1 in hex) and,
    if asked for, payload, which is null for revisits.
    """
    schema = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        names = [name.strip().split(" ")[0] for name in schema.split(",")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for headers, block in parsed_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                    response = headers["WARC-Type"] == "response"
                    if response and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{name}: the payload of page {headers['Page-ID']} is damaged")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    rows.append((int(headers["Page-ID"]) if headers["Page-ID"] else None, headers["WARC-Target-URI"],
                                 headers["WARC-Type"], int(headers["Refers-To-Page-ID"]) if not response else None,
                                 size, digest.hex(), payload if response and with_payload else None))
                    held += len(block)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), types)), names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True), types)), names)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    records = files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, schema)
    return records if with_payload else records.drop("payload")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to archives, read them back, and return each page's record."""
    folder = new_output_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder)
    return read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
