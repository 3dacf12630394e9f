"""Web pages written as WARC archives, and archives read back.

The writer puts records in order of their ids, cuts the order into shards of
about equal payload, and rolls a shard's files by compressed size. Shards, file
names and bytes follow from the pages alone, so a task that runs again writes
the same files. Files get their names once complete, and count once the manifest
lists them. A payload that occurs again is stored once and then referred to.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
#: Shorter payloads are stored each time: a reference would take as much room.
MIN_SHARED_BYTES = 100
#: Pages whose ids place the shards' limits, about; chosen by a hash of the id, so they are the same each time.
SAMPLED_PAGES = 100_000
CAPTURED_AT = "1970-01-01T00:00:00Z"

MANIFEST = "shard int, file string, n_records long, n_bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
           "payload binary")


def record_id(page_id: int | None, digest: str, repeat: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{repeat}')}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                  repeat: int, captured_at: str) -> bytes:
    """One compressed record. A revisit keeps the HTTP headers of the page and leaves out its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = ["WARC-Type: response"]
    if refers_to is None:
        block += payload
    else:
        kind = ["WARC-Type: revisit", f"WARC-Refers-To: {record_id(refers_to, digest, 0)}",
                "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                f"Refers-To-Page: {refers_to}"]
    if page_id is not None:
        kind.append(f"Page: {page_id}")
    if url is not None:
        kind.append(f"WARC-Target-URI: {quote(url, safe=chr(37) + ''.join(map(chr, range(33, 127))))}")
    head = "\r\n".join([
        "WARC/1.1", *kind, f"WARC-Record-ID: {record_id(page_id, digest, repeat)}", f"WARC-Date: {captured_at}",
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class ArchiveFile:
    """A file that is written under a temporary name and gets its own when complete."""

    def __init__(self, folder: str, shard: int, number: int):
        self.files, root = FileSystem.from_uri(folder)
        self.shard, self.name = shard, f"pages-{shard:06d}-{number:04d}.warc.gz"
        self.temporary, self.final = f"{root}/{self.name}.{uuid.uuid4().hex}.tmp", f"{root}/{self.name}"
        self.stream = self.files.open_output_stream(self.temporary, compression=None)
        self.n_records = self.n_bytes = 0

    def add(self, record: bytes) -> None:
        self.stream.write(record)
        self.n_records += 1
        self.n_bytes += len(record)

    def commit(self) -> dict:
        self.stream.close()
        self.files.move(self.temporary, self.final)
        return {"shard": self.shard, "file": self.name, "n_records": self.n_records, "n_bytes": self.n_bytes}


def _shard_limits(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Ids at which a new shard starts, from the sizes of a fixed sample of the pages."""
    size = F.octet_length("payload").cast("long")
    n, total = pages.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    shards = -(-total // shard_bytes)
    if shards <= 1:
        return np.zeros(0, np.int64)
    every = max(1, n // SAMPLED_PAGES)
    sample = pages.where(F.col("id").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(every)) == 0)).groupBy("id").agg(
        F.sum(size).alias("size")).orderBy("id").toArrow()
    upto = np.cumsum(sample["size"].to_numpy())
    return np.unique(sample["id"].to_numpy()[np.searchsorted(upto, upto[-1] * np.arange(1, shards) / shards)])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   captured_at: str = CAPTURED_AT) -> None:
    """Write one record for each row of ``pages`` to a new ``folder`` on storage that all executors share.

    Of rows with equal payloads of at least MIN_SHARED_BYTES, that with the
    smallest id holds the payload, the others refer to it. Null payloads count
    as empty, null urls leave their header out. Rows without an id are stored in
    full. Rows that repeat an id refer to the first of them.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    limits = spark.sparkContext.broadcast(_shard_limits(rows, shard_bytes))

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits.value, ids.fill_null(-2 ** 63).to_numpy(), "right"), pa.int32())

    # Only what a page refers to is joined by payload. It then travels to the page's shard as a row of its own.
    shared = rows.where((F.octet_length("payload") >= MIN_SHARED_BYTES) & F.col("id").isNotNull()).select("id", "digest")
    holders = shared.groupBy("digest").agg(F.min("id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    notes = shared.join(holders, "digest").select("id", "digest", "holder").distinct()
    ordered = (
        rows.unionByName(notes, allowMissingColumns=True).withColumn("shard", shard_of("id"))
        .repartitionById(len(limits.value) + 1, F.col("shard"))
        .sortWithinPartitions("shard", "id", "digest", F.col("payload").isNotNull(), "url")
        .select("shard", "id", "url", "payload", "digest", "holder"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done, number = None, [], 0
        previous, holder, repeat = None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                page = (row["id"], row["digest"])
                if page != previous:
                    previous, holder, repeat = page, row["holder"], 0
                if row["payload"] is None:
                    continue
                if file and (file.shard != row["shard"] or file.n_bytes >= file_bytes):
                    done.append(file.commit())
                    number = number + 1 if file.shard == row["shard"] else 0
                    file = None
                file = file or ArchiveFile(folder, row["shard"], number)
                first = holder is None or (holder == row["id"] and repeat == 0)
                file.add(format_record(*page[:1], row["url"], row["payload"], row["digest"], None if first else holder,
                                       repeat, captured_at))
                repeat += 1
        if file:
            done.append(file.commit())
        yield pa.RecordBatch.from_pylist(done, pa.schema([
            ("shard", pa.int32()), ("file", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]))

    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[dict]:
    """The records of one archive file, with the digests of stored payloads computed anew."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        http, _, payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        revisit = head["WARC-Type"] == "revisit"
        number = lambda name: int(head[name]) if name in head else None
        yield {
            "page_id": number("Page"), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
            "refers_to": number("Refers-To-Page"),
            "payload_digest": head["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row for each record in the files that the manifest of ``folder`` lists. Revisits have no payload."""
    files = spark.read.parquet(f"{folder}/manifest").select("file", "n_bytes")
    n = max(1, files.count())
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
              ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with gzip.GzipFile(fileobj=storage.open_input_file(f"{root}/{name}")) as stream:
                rows, size = [], 0
                for record in read_records(stream):
                    size += record["payload_bytes"]
                    rows.append(record if with_payload else record | {"payload": None})
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return files.repartition(n, "file").mapInArrow(read, RECORDS)
