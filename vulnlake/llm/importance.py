"""Importance resampling: draw the documents that read most like a target collection.

A document's features are its words and pairs of neighbouring words, hashed into buckets
by their CRC. A bucket that is more common in the target than in the corpus has a gain,
and a document's weight is the mean gain of its features. Random noise that depends on
the id alone turns the highest scores into a draw without replacement.

Texts repeat the same words and pairs over and over. The most frequent words are sent to
every task with their CRC, the most frequent pairs with their bucket. The CRC of anything
else is computed from its bytes, starting from the first word's CRC for a pair. Which
features are frequent only changes how fast a bucket is found, never which one.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.columns import scan, totals
from vulnlake.llm.hashing import LOWER, SEED, Known, SpanHashes, joined_bytes, mix, small_batches, word_spans
from vulnlake.operators.ordering import number_rows
from vulnlake.session import Scratch

BUCKETS = 10_000
FREQUENT, LONG_FEATURE = 1 << 16, 64

#: Bytes between words: all of ASCII except digits and letters.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

CRC_STEP = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_STEP = np.where(CRC_STEP & 1, (CRC_STEP >> 1) ^ np.uint32(0xEDB88320), CRC_STEP >> 1).astype(np.uint32)


def continued_crc(crc: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of texts known by their ``crc``, each continued by a span of ``data``."""
    crc, size = ~crc, end - start
    order = np.argsort(-size, kind="stable")
    active = order[np.searchsorted(-size[order], -LONG_FEATURE, side="left"):]
    for step in range(int(size[active].max(initial=0))):
        active = active[:np.searchsorted(-size[active], -step, side="left")]
        state = crc[active]
        crc[active] = CRC_STEP[(state ^ data[start[active] + step]) & np.uint32(255)] ^ (state >> np.uint32(8))
    for i in np.flatnonzero(size > LONG_FEATURE):
        crc[i] = ~np.uint32(zlib.crc32(data[start[i]:end[i]].tobytes(), int(~crc[i])))
    return ~crc


class Features:
    """Words and pairs of neighbouring words of a batch of texts."""

    def __init__(self, texts: pa.Array):
        data, bounds = joined_bytes(texts)
        self.data = LOWER[data]
        self.start, self.end, self.row = word_spans(self.data, bounds, BETWEEN)
        self.words = SpanHashes(self.data).spans(self.start, self.end)
        self.first = np.flatnonzero(self.row[1:] == self.row[:-1])
        self.pairs = mix(self.words[self.first] * SEED + self.words[self.first + 1])

    def text(self, word: int, count: int) -> bytes:
        return b" ".join(self.data[self.start[i]:self.end[i]].tobytes() for i in range(word, word + count))

    def buckets(self, words: Known, pairs: Known) -> tuple[np.ndarray, np.ndarray]:
        """Row and bucket of every feature, repeats included."""
        known, crc = words.find(self.words)
        rare = np.flatnonzero(~known)
        crc[rare] = continued_crc(np.zeros(len(rare), np.uint32), self.data, self.start[rare], self.end[rare])
        known, pair = pairs.find(self.pairs)
        rare = np.flatnonzero(~known)
        at = self.first[rare]
        spaced = ~crc[at]
        spaced = ~(CRC_STEP[(spaced ^ np.uint32(32)) & np.uint32(255)] ^ (spaced >> np.uint32(8)))
        pair[rare] = continued_crc(spaced, self.data, self.start[at + 1], self.end[at + 1]) % np.uint32(BUCKETS)
        return np.concatenate([self.row, self.row[self.first]]), np.concatenate([crc % np.uint32(BUCKETS), pair]).astype(np.int64)


def frequent_features(docs: DataFrame) -> tuple[Known, Known]:
    """The words and the pairs that are most frequent in ``docs``, at most 65,536 of each.

    Tasks report what makes up at least one in 20,000 words of a batch, and never a feature of
    over 64 bytes, so their lists and the result are small however large the corpus is.
    """
    def count(batches):
        for batch in small_batches(batches, "text", 1 << 22):
            found, rows = Features(batch.column("text")), []
            for size, hashes, place in ((1, found.words, np.arange(len(found.words))), (2, found.pairs, found.first)):
                _, at, times = np.unique(hashes, return_index=True, return_counts=True)
                often = times >= max(2, len(found.words) // 20_000)
                rows += [(found.text(place[i], size), size, int(n)) for i, n in zip(at[often], times[often])]
            rows = [r for r in rows if len(r[0]) <= LONG_FEATURE]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.int32(), pa.int64()))], names=["feature", "size", "n"])

    counted = docs.select("text").mapInArrow(count, "feature binary, size int, n long").groupBy("size", "feature").agg(F.sum("n").alias("n"))
    tables = []
    for size in (1, 2):
        top = counted.filter(F.col("size") == size).orderBy(F.desc("n"), "feature").limit(FREQUENT).select("feature").toArrow()
        features = [f.as_py() for f in top.column("feature")]
        found = Features(pa.array([f.decode() for f in features], pa.string()))
        crc = np.array([zlib.crc32(f) for f in features], np.uint32)
        tables.append(Known(found.words, crc, 18) if size == 1 else Known(found.pairs, crc % np.uint32(BUCKETS), 18))
    return tuple(tables)


@dataclass
class Weights:
    """Gain of every bucket, with the frequent features that speed up finding buckets."""
    gains: np.ndarray
    words: Known
    pairs: Known


def learn_weights(docs: DataFrame, target: DataFrame) -> Weights:
    """Compare the buckets of all texts of ``docs`` with those of all texts of ``target``."""
    words, pairs = frequent_features(docs)
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batch):
        total = np.zeros(BUCKETS, np.int64)
        for part in small_batches([batch], "text"):
            total += np.bincount(Features(part.column("text")).buckets(*shared.value)[1], minlength=BUCKETS)
        return total

    held, wanted = (totals(table.select("text"), count, "long") for table in (docs, target))
    all_held, all_wanted = sum(held.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted.get(b, 0) + 1) * (all_held + BUCKETS) / ((held.get(b, 0) + 1) * (all_wanted + BUCKETS))))
    return Weights(np.array([gain(b) for b in range(BUCKETS)], np.int64), words, pairs)


def _noise(seed: int, doc_id: int | None) -> int:
    """A fixed draw from a Gumbel distribution for each id, in thousandths."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, least_words: int = 20) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (doc_id, text) for a draw towards ``target`` (text).

    ``percent`` of the documents with at least ``least_words`` words are drawn: those with the
    highest scores, ties to the smaller doc_id, a null doc_id last. Their rank counts from 1; it is
    null for all others. Null, empty and wordless texts have no features and weight 0. Repeated rows
    are drawn one by one. Returns doc_id, tag (a hash of the text), n_features, weight, score, rank.
    """
    scratch, shared = Scratch(docs.sparkSession, "importance"), docs.sparkSession.sparkContext.broadcast(learn_weights(docs, target))

    def score(batches):
        weights = shared.value
        for batch in small_batches(batches, "text"):
            found = Features(batch.column("text"))
            row, bucket = found.buckets(weights.words, weights.pairs)
            n = np.bincount(row, minlength=len(batch))
            weight = np.bincount(row, weights.gains[bucket], len(batch)).astype(np.int64) // np.maximum(n, 1)
            noise = np.array([_noise(seed, i) for i in batch.column("doc_id").to_pylist()], np.int64)
            enough = np.bincount(found.row, minlength=len(batch)) >= least_words
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("tag"), *map(pa.array, (n, weight, weight + noise, enough))],
                                             names=["doc_id", "tag", "n_features", "weight", "score", "enough"])

    rows = docs.select("doc_id", F.xxhash64("text").alias("tag"), "text")
    scored = scratch.save("scored", rows.mapInArrow(score, "doc_id long, tag long, n_features long, weight long, score long, enough boolean"))
    drawn = percent * scored.filter("enough").count() // 100
    placed = number_rows(scored, [F.desc("enough"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("tag")], "place")
    return placed.select("doc_id", "tag", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows with the same doc_id and text are drawn together."""
    drawn = rank_documents(docs, target, percent, seed).filter("rank is not null").select("doc_id", "tag")
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["doc_id"]) & (F.xxhash64(docs["text"]) == drawn["tag"]), "left_semi")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of all documents towards the texts of the benchmark."""
    ranked = rank_documents(scan(spark, data_dir, "documents"), scan(spark, data_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
