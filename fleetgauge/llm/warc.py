"""Write pages to WARC archives and read them back.

A record's id is a hash of its page, so equal ranges of ids hold about equal numbers of records
whatever the pages are. Each range is one shard: a task sorts its records by id and writes them,
rolling to a new file when one reaches its compressed size. The same pages give the same files,
byte for byte, so a task that runs again replaces its files by equal ones. A file is written under a
temporary name and renamed when it is complete; the manifest, a table that Spark commits at the
end, names the files that count.

Files are written with pyarrow's file systems (local and shared folders, HDFS, S3, GCS), each task its own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.common import importable_on_workers, portions
from fleetgauge.session import written

FILE_BYTES = 256 << 20
SHARD_BYTES = 1 << 30
#: Equal ranges of record ids; shards are runs of them.
RANGES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def digest(content: bytes) -> str:
    """The SHA-1 of some bytes in base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    fields = headers | {"Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


def page_record(row: dict, date: str) -> bytes:
    """The response of a page, or the revisit that refers to it."""
    payload = (row["html"] or "").encode()
    revisit = row["refers_to"] is not None
    block = HTTP % row["payload_bytes"] + (b"" if revisit else payload)
    url = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in row["url"] or "") or None
    return record({
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:uuid:{uuid.UUID(row['record'])}>",
        "WARC-Date": date, "WARC-Target-URI": url, "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:uuid:{uuid.UUID(row['original'])}>" if revisit else None,
        "Page-ID": row["page_id"], "Payload-Length": row["payload_bytes"], "Refers-To-Page-ID": row["refers_to"]}, block)


class ShardFiles:
    """The files of one shard, rolled by compressed size."""

    def __init__(self, folder: str, shard: int, most_bytes: int) -> None:
        self.system, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.most_bytes, self.number = shard, most_bytes, 0
        self.stream = None

    def add(self, content: bytes, date: str) -> Iterator[tuple]:
        """Write a record; gives the file that this completes, if any."""
        if self.stream is None:
            self.name = f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.folder}/{self.name}.{uuid.uuid4().hex}.tmp"
            self.stream = self.system.open_output_stream(self.temporary, compression=None)
            self.bytes, self.records, self.sha = 0, 0, hashlib.sha256()
            own = uuid.uuid5(uuid.NAMESPACE_URL, self.name)
            self._write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{own}>", "WARC-Date": date,
                                "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._write(content)
        self.records += 1
        if self.bytes >= self.most_bytes:
            yield from self.close()

    def _write(self, content: bytes) -> None:
        self.stream.write(content)
        self.sha.update(content)
        self.bytes += len(content)

    def close(self) -> Iterator[tuple]:
        """Complete the open file, if there is one, and give its row of the manifest."""
        if self.stream is not None:
            self.stream.close()
            self.stream = None
            final = f"{self.folder}/{self.name}"
            if self.system.get_file_info(final).type == fs.FileType.NotFound:
                self.system.move(self.temporary, final)
            else:  # an earlier attempt at this task has completed the same file
                self.system.delete_file(self.temporary)
            self.number += 1
            yield self.name, self.records, self.bytes, self.sha.hexdigest()


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``folder``; returns the manifest.

    Of pages with equal html, that with the largest id is a response and the others are revisits that
    refer to its record. Rows that share that largest id are all responses, as are pages without an id
    if no equal page has one. A null html is an empty payload. Other columns aren't stored.
    """
    spark = pages.sparkSession
    importable_on_workers(spark)
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns({
        "sha1": F.sha1(F.col("html").cast("binary")), "payload_bytes": F.octet_length("html").cast("long")}).withColumn(
        "record", F.md5(F.concat_ws("|", F.coalesce(F.col("page_id").cast("string"), F.lit("-")), F.coalesce("url", F.lit("-")), "sha1")))
    # Written first, so that Spark knows its size: if it can be broadcast, the pages are shuffled once only.
    copies = written(named.groupBy("sha1").agg(F.max(F.struct("page_id", "record")).alias("last"), F.count(F.lit(1)).alias("n"))
                     .filter("n > 1").select(F.unhex("sha1").alias("of"), F.col("last.page_id").alias("kept"), F.col("last.record").alias("original")),
                     "page_copies")
    total = named.agg(F.sum("payload_bytes")).first()[0] or 0
    shards = min(RANGES, 1 + total // shard_bytes + spark.sparkContext.defaultParallelism)
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    records = (named.join(copies, F.unhex("sha1") == F.col("of"), "left").withColumn("refers_to", refers)
               .withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
               .withColumn("shard", F.expr(f"cast(conv(substr(record, 1, 4), 16, 10) * {shards} div {RANGES} as int)"))
               .drop("of", "kept"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done = None, []
        for batch in portions(batches, "html"):
            for row in batch.to_pylist():
                if files is None or files.shard != row["shard"]:
                    done += files.close() if files else []
                    files = ShardFiles(folder, row["shard"], file_bytes)
                done += files.add(page_record(row, date), date)
        done += files.close() if files else []
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["file", "records", "bytes", "sha256"])

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    manifest = (records.repartitionById(int(shards), F.col("shard")).sortWithinPartitions("shard", "record", "page_id")
                .mapInArrow(write, "file string, records long, bytes long, sha256 string"))
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an archive, one record in memory at a time."""
    with gzip.open(stream) as content:
        while version := content.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {version[:20]!r}")
            headers = {}
            while (line := content.readline().decode().rstrip("\r\n")):
                name, _, value = line.partition(": ")
                headers[name] = value
            yield headers, content.read(int(headers["Content-Length"]))
            content.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of the archives that the manifest of ``folder`` names, checked against their digests.

    Returns ``page_id``, ``url``, ``html`` (null for revisits), ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.
    """
    importable_on_workers(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        number = lambda value: int(value) if value else None
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        payload = block.partition(b"\r\n\r\n")[2] if headers["WARC-Type"] == "response" else None
                        found = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if payload is not None and digest(payload) != found:
                            raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} doesn't match its digest")
                        rows.append((number(headers.get("Page-ID")), headers.get("WARC-Target-URI"),
                                     None if payload is None else payload.decode(), int(headers["Payload-Length"]), found,
                                     headers["WARC-Type"], number(headers.get("Refers-To-Page-ID"))))
                        size += len(block)
                        if size > 8_000_000:
                            yield as_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = ["page_id", "url", "html", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(spark.sparkContext.defaultParallelism, "file").mapInArrow(
        read, "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long")
