"""Exact removal of long byte strings that occur earlier in the corpus.

Every string of ``length`` bytes that also starts earlier (in a document with a
smaller id, or before in the same one) is removed, at any byte offset. Sorting all
suffixes of a corpus is what this asks for in principle, but a fixed match length
allows a sparse form that Spark can shuffle:

1. Each window of ``length`` bytes belongs to the smallest of its 50-byte substrings
   (by hash). Neighbouring windows mostly share it, so they travel as one run, one
   short row for about 26 bytes of text.
2. Equal windows share their smallest substring. Runs whose substring occurs once in
   the corpus are therefore finished; that is nearly all text that is not repeated.
3. A run equal to an earlier run is removed whole. Only where different runs share a
   substring, at the edges of copies, are single windows compared.

All groups are reduced by partial aggregates and plain joins, so a passage in a third
of all documents is spread over many tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.columns import scan
from vulnlake.llm.hashing import SpanHashes, first_in_row, joined_bytes, sliding_min, small_batches
from vulnlake.session import Scratch

CORE = 50
RUN = "bucket long, run long, id long, tag int, start int, windows int, again boolean, loops boolean"
WINDOW = "hash long, id long, tag int, start int, again boolean"


def packed(high: str, low) -> Column:
    """Two numbers below 2^31 in one long, the smallest form in which Spark gathers pairs."""
    return F.shiftleft(F.col(high).cast("long"), 32) + low


def unpacked(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    pairs = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _runs(length: int):
    core_count = length - CORE + 1

    def scan_batches(batches):
        for batch in small_batches(batches, "text"):
            data, bounds = joined_bytes(batch.column("text"))
            if len(data) < length:
                continue
            hashes = SpanHashes(data)
            cores = hashes.windows(CORE)
            place_bits = np.uint64(max(24, len(data).bit_length()))
            least = sliding_min((cores >> place_bits << place_bits) | np.arange(len(cores), dtype=np.uint64), core_count)
            value = least >> place_bits
            breaks = np.append(True, value[1:] != value[:-1])
            breaks[bounds[:-1][bounds[:-1] < len(breaks)]] = True
            start = np.flatnonzero(breaks)
            row = np.searchsorted(bounds, start, side="right") - 1
            windows = np.minimum(np.append(start[1:], len(least)), bounds[row + 1] - length + 1) - start
            start, row, windows = start[windows > 0], row[windows > 0], windows[windows > 0]
            if not len(start):
                continue
            at = (least & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
            bucket, run = cores[at[start]], hashes.spans(start, start + windows + length - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket.view(np.int64)), pa.array(run.view(np.int64)),
                batch.column("id").take(pa.array(row)), batch.column("tag").take(pa.array(row)),
                pa.array((start - bounds[row]).astype(np.int32)), pa.array(windows.astype(np.int32)),
                pa.array(~first_in_row(row, run ^ bucket)), pa.array(at[start] != at[start + windows - 1]),
            ], names=["bucket", "run", "id", "tag", "start", "windows", "again", "loops"])
    return scan_batches


def _windows(length: int):
    def scan_batches(batches):
        for batch in small_batches(batches, "text"):
            data, bounds = joined_bytes(batch.column("text"))
            runs = batch.column("runs")
            first, count = unpacked(runs)
            row = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy(zero_copy_only=False))
            before = np.cumsum(count) - count
            start = np.repeat(first - before, count) + np.arange(count.sum())
            row = np.repeat(row, count)
            hashes = SpanHashes(data).spans(start + bounds[row], start + bounds[row] + length)
            order = np.lexsort((start, row))
            row, start, hashes = row[order], start[order], hashes[order]
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(row)), batch.column("tag").take(pa.array(row)),
                pa.array(start.astype(np.int32)), pa.array(~first_in_row(row, hashes))], names=["hash", "id", "tag", "start", "again"])
    return scan_batches


def _merged(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of the same row that overlap or touch."""
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    base = row * (end.max(initial=0) + 2)
    reach = np.maximum.accumulate(end + base)
    opens = np.flatnonzero(np.append(True, start[1:] + base[1:] > reach[:-1])[:len(row)])
    last = np.append(opens[1:], len(row)) - 1 if len(opens) else opens
    return row[opens], start[opens], reach[last] - base[last]


def _cut(batches):
    """Remove the stretches of each text and hash what is left."""
    for batch in batches:
        data, bounds = joined_bytes(batch.column("text"))
        cuts = batch.column("cuts")
        row = np.repeat(np.arange(len(batch)), cuts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        row, start, end = _merged(row, *unpacked(cuts))
        first = np.searchsorted(row, np.arange(len(batch) + 1))
        removed = np.diff(np.concatenate([[0], np.cumsum(end - start)])[first])
        digests = []
        for i in range(len(batch)):
            kept, at = hashlib.sha256(), bounds[i]
            for k in range(first[i], first[i + 1]):
                kept.update(data[at:bounds[i] + start[k]])
                at = bounds[i] + end[k]
            kept.update(data[at:bounds[i + 1]])
            digests.append(kept.hexdigest())
        spans = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], names=["start", "end"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(np.diff(first)), pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), spans)],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])


def repeated_spans(docs: DataFrame, scratch: Scratch, length: int = 100) -> DataFrame:
    """Stretches of each document that occur earlier: id, tag and an array ``cuts`` of packed (start, end), which may overlap.

    ``docs`` has the columns id, tag and text; id and tag name a row.
    """
    runs = docs.mapInArrow(_runs(length), RUN)
    shared = runs.groupBy("bucket").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).filter("n > 1 or loops").select("bucket")
    runs = scratch.save("runs", runs.join(shared, "bucket", "left_semi"))

    firsts = runs.filter("not again").groupBy("bucket", "run").agg(F.min("id").alias("first"), F.max("loops").alias("loops"))
    mixed = firsts.groupBy("bucket").agg((F.count("*") > 1).alias("several"), F.max("loops").alias("loops")).filter("several or loops")
    judged = runs.join(firsts.select("bucket", "run", "first"), ["bucket", "run"])
    judged = judged.withColumn("copied", F.expr("again or first < id")).join(mixed.select("bucket", F.lit(True).alias("mixed")), "bucket", "left")
    judged = scratch.save("judged", judged.filter("copied or mixed").select("id", "tag", "start", "windows", "copied"))

    scratch.drop("runs")
    open_runs = judged.filter("not copied").groupBy("id", "tag").agg(F.collect_set(packed("start", F.col("windows"))).alias("runs"))
    windows = docs.join(open_runs, ["id", "tag"]).select("id", "tag", "text", "runs").mapInArrow(_windows(length), WINDOW)
    windows = scratch.save("windows", windows)
    earliest = windows.groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").select("hash", "first")
    copied = windows.join(earliest, "hash").filter("again or first < id")
    stretch = packed("start", F.col("start") + F.col("windows") + F.lit(length - 1))
    cuts = judged.filter("copied").unionByName(copied.select("id", "tag", "start", F.lit(1).alias("windows"), F.lit(True).alias("copied")))
    return scratch.save("cuts", cuts.groupBy("id", "tag").agg(F.collect_list(stretch).alias("cuts")))


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Per document, what stays after removing every ``length``-byte string that also starts earlier.

    ``docs`` has the columns doc_id and text. Returns doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 and the removed stretches. A null text counts as empty; a null doc_id comes
    after all others; rows that share a doc_id are not earlier than each other. One row
    comes back for each input row. Strings are compared by 64-bit hashes.
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("id"),
                       F.hash(F.coalesce("text", F.lit(""))).alias("tag"))
    cuts = repeated_spans(rows.select("id", "tag", "text"), scratch, length)
    return rows.join(cuts, ["id", "tag"], "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "cuts").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start int, end int>>")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without its repeated 100-byte strings."""
    return remove_repeated_bytes(scan(spark, data_dir, "documents").select("doc_id", "text")).drop("removed")
