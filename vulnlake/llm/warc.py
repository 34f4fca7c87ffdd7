"""Web archives (WARC 1.1) written in deterministic shards and read back.

Pages are cut into ranges of their id and sorted, each range is written by one task, and
a file is closed once its compressed size reaches a limit. Every record is a gzip member
of its own with headers and digests made anew from the payload, and without clock times
or random names, so a task that runs again writes the same bytes. A file appears under
its final name only when it is complete, and counts only when the manifest lists it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.columns import range_bounds, range_index, scan
from vulnlake.session import Scratch

LAST = 2**63 - 1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _name(page_id: int) -> str:
    return "" if page_id == LAST else str(page_id)


def _record_id(page_id: int, digest: str, url: str | None = "") -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{_name(page_id)} {url} {digest}')}>"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str, shared: bool) -> bytes:
    """One compressed record: a response with its payload, or a revisit with the HTTP headers alone.

    The id of a response that others may revisit (``shared``) follows from its page and digest alone.
    """
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    head = {"WARC-Type": "revisit" if revisit else "response",
            "WARC-Record-ID": _record_id(page_id, digest) if shared and not revisit else _record_id(page_id, digest, f"{url} "),
            "WARC-Date": date, "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or ""), "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}", "Page-ID": _name(page_id)}
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to, digest), "Refers-To-Page-ID": _name(refers_to)}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


class _ShardFile:
    """One archive file, under a temporary name until it is complete."""

    def __init__(self, folder: str, name: str):
        self.files, root = FileSystem.from_uri(folder)
        self.name, self.final = name, f"{root}/{name}"
        self.temporary = f"{root}/_writing-{name}-{TaskContext.get().taskAttemptId()}"
        self.stream, self.records, self.bytes, self.sha = self.files.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()

    def add(self, record: bytes) -> None:
        self.stream.write(record)
        self.sha.update(record)
        self.records, self.bytes = self.records + 1, self.bytes + len(record)

    def close(self) -> tuple:
        self.stream.close()
        self.files.move(self.temporary, self.final)
        return self.name, self.records, self.bytes, self.sha.hexdigest()


def write_archives(pages: DataFrame, folder: str, shards: int | None = None, shard_bytes: int = 1 << 28, roll_bytes: int = 1 << 30,
                   least_revisit: int = 100, date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder`` and return the lazy manifest.

    Of equal payloads of at least ``least_revisit`` bytes the one with the smallest page_id
    is stored and the others revisit it; with equal ids the first row is stored. A null html
    is an empty payload and null ids come last. Without ``shards``, there are as many as shuffle
    partitions, or more if one would exceed about ``shard_bytes`` of payload. The files are written
    when the manifest is.
    """
    spark = pages.sparkSession
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)
    rows = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(LAST)).alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    if not shards:
        total = rows.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_bytes))
    shard = range_index(F.col("page_id"), range_bounds(rows, "page_id", shards))

    digests = rows.filter(F.octet_length("payload") >= least_revisit).select("page_id", F.sha2("payload", 256).alias("digest"))
    stored = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = digests.join(stored, "digest").filter("page_id > refers_to").distinct()
    both = revisits.withColumn("kind", F.lit(0)).unionByName(rows.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    ranged = both.withColumn("shard", shard).repartitionByRange(shards, "shard").sortWithinPartitions("shard", "page_id", "kind", "url", F.xxhash64("payload"))

    def write(batches):
        file, done, at, page, known, part = None, [], None, None, {}, 0
        for batch in batches:
            for shard, page_id, kind, digest, refers_to, url, payload in zip(*(batch.column(c).to_pylist() for c in (
                    "shard", "page_id", "kind", "digest", "refers_to", "url", "payload"))):
                if page_id != page:
                    page, known = page_id, {}
                if kind == 0:
                    known[digest] = refers_to
                    continue
                if file and (shard != at or file.bytes >= roll_bytes):
                    done.append(file.close())
                    file = None
                part = 0 if shard != at else part + (file is None)
                at = shard
                file = file or _ShardFile(folder, f"pages-{shard:05d}-{part:05d}.warc.gz")
                digest = hashlib.sha256(payload).hexdigest()
                file.add(_record(page_id, url, payload, digest, known.get(digest), date, len(payload) >= least_revisit))
                if len(payload) >= least_revisit:
                    known.setdefault(digest, page_id)
        if file:
            done.append(file.close())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*done)) or [[]] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                         names=["file", "records", "bytes", "sha256"])

    return ranged.mapInArrow(write, MANIFEST)


def parse_records(stream):
    """Headers and block of every record of a compressed archive, one gzip member at a time."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            parts.append(member.decompress(rest))
            rest = member.unused_data if member.eof else stream.read(1 << 20)
            if not member.eof and not rest:
                raise ValueError("the archive ends within a record")
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, body[:int(fields["Content-Length"])]


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of all files that ``manifest`` lists; digests are checked against the payloads."""
    def read(batches):
        names = [f.split()[0] for f in RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, kinds)], names=names)
        number = lambda text: int(text) if text else None
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                for fields, block in parse_records(files.open_input_stream(f"{root}/{name}", compression=None)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in {name}: page {fields['Page-ID']}")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    rows.append((number(fields["Page-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"],
                                 number(fields.get("Refers-To-Page-ID")), None if revisit else payload))
                    held += len(payload)
                    if held > 1 << 24:
                        yield table(rows)
                        rows, held = [], 0
                yield table(rows)

    return manifest.select("file").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives and list what the archives hold."""
    scratch = Scratch(spark, "archives")
    folder = f"{scratch.root}/warc"
    manifest = scratch.save("manifest", write_archives(scan(spark, data_dir, "pages"), folder))
    return read_archives(manifest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))), folder).drop("url", "payload")
