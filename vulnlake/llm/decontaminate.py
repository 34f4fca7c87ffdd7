"""Benchmark items that leaked into documents, by MinHash containment search.

Similarity of whole sets cannot find a short test item in a long document, but under
each of sixteen permutations the smallest shingle of an item stands in a document with
a chance equal to the item's containment there. Items at containment 0.75 thus escape
with a chance of about 2 in ten billion, whatever the document's length. Items are
partitioned by size: small ones are looked up by all their shingles, larger ones by
their sixteen minima, and only documents large enough to hold them are candidates.
Candidates are confirmed on full shingle sets.

All steps are Spark expressions. The lookup table is broadcast in blocks of a fixed
number of items, so its size does not grow with the benchmark. If there are several
blocks, the shingles of the documents are written once and read for each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.columns import scan, shingle_hashes
from vulnlake.session import Scratch

MINIMA = 16
BLOCK_ITEMS = 20_000


def _signatures(items: DataFrame) -> DataFrame:
    """The shingles by which each item is looked up."""
    def least(permutation: int):
        ordered = F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(permutation)).alias("order"), s.alias("shingle")))
        return F.array_min(ordered).getField("shingle")

    minima = F.array_distinct(F.array(*map(least, range(MINIMA))))
    chosen = F.when(F.size("shingles") <= MINIMA, F.col("shingles")).otherwise(minima)
    return items.select("item_id", F.size("shingles").alias("item_size"), F.explode(chosen).alias("shingle"))


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 75, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: doc_id, tag, item_id, containment.

    ``docs`` has doc_id and text, ``items`` item_id and text. An item is held when at least
    ``percent`` / 100 of its distinct five-word shingles occur in the document; an item of
    fewer words is one shingle, held only by the same short text. Null and empty texts hold
    nothing and are held by nothing. ``tag`` is a hash of the document's text that tells rows
    with equal doc_id apart; repeated rows give one pair.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"), "text")
    items = scratch.save("items", items.select("item_id", shingle_hashes(F.col("text")).alias("shingles")).filter("size(shingles) > 0").distinct())
    blocks = max(1, -(-items.count() // block_items))
    keys = _signatures(items).withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    hashed = rows.select("id", "tag", shingle_hashes(F.col("text")).alias("shingles"))
    if blocks > 1:
        hashed = scratch.save("sets", hashed)
    exploded = hashed.select("id", "tag", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    hits = [exploded.join(F.broadcast(keys.filter(F.col("block") == b)), "shingle").filter(f"100 * size >= {percent} * item_size") for b in range(blocks)]
    pairs = scratch.save("pairs", reduce(DataFrame.union, [h.select("id", "tag", "item_id") for h in hits]).distinct())

    suspects = rows.join(pairs.select("id", "tag").distinct(), ["id", "tag"]).dropDuplicates(["id", "tag"])
    suspects = scratch.save("suspects", suspects.select("id", "tag", shingle_hashes(F.col("text")).alias("held")))
    both = pairs.join(suspects, ["id", "tag"]).join(items, "item_id")
    shared = F.size(F.array_intersect("shingles", "held"))
    return both.select(F.when(F.col("id") < 2**63 - 1, F.col("id")).alias("doc_id"), "tag", "item_id", (shared / F.size("shingles")).alias("containment")).filter(
        F.col("containment") * 100 >= percent)


def drop_leaked(docs: DataFrame, items: DataFrame, percent: int = 75) -> DataFrame:
    """Remove the documents that hold a benchmark item; all others keep their rows and columns."""
    leaked = find_leaks(docs, items, percent).select("doc_id", "tag").distinct()
    same = docs["doc_id"].eqNullSafe(leaked["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == leaked["tag"])
    return docs.join(leaked, same, "left_anti")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(scan(spark, data_dir, "documents").select("doc_id", "text"), scan(spark, data_dir, "benchmark")).drop("tag").distinct()
