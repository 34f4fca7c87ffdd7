"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingles gives two signature values, the minimum and
the maximum, so 192 hash functions fill a signature of 384. Both are unbiased for the
set similarity. Signatures are cut into 64 bands of six values; documents that agree on
a band are compared on their full sets. A pair at similarity 0.75 shares no band with
a chance of about 4 in a million. The extremes of very small sets depend on each other, so
texts of up to 32 shingles also meet on their smallest shingles: two sets that are similar
enough always have one of these in common.

Equal sets count once. A document is first compared with one other only, the one among
its band neighbours that meets most texts, usually the least edited copy. What that
links is joined into components. Texts with the same central neighbour form a family. A
text that shares a band with a member of a larger component is then compared with all
of that member's family: one by one where it is small, in blocks of 256 texts where it
is large, except for blocks whose sets are too different in size. A band in which many
families meet, such as that of a passage found in unrelated texts, is compared in blocks as
a whole, since each of its texts would otherwise ask for each of the families. No pair that
shares a band and can be similar is left out, and pairs are never written out for a large group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.columns import free_name, scan
from vulnlake.llm.graph import components
from vulnlake.llm.hashing import SEED, mix, shingles, small_batches
from vulnlake.session import Scratch

BANDS, BAND_VALUES = 64, 6
SMALL, BLOCK, FEW_FAMILIES = 16, 256, 4
SHORT = 32


def _short_keys(row: np.ndarray, hashes: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the smallest shingles of short texts, as many as could all be missing in a similar set, and one more."""
    short = size[row] <= SHORT
    row, hashes = row[short], hashes[short]
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    chosen = place <= size[row] + (-percent * size[row]) // 100
    return row[chosen], mix(hashes[chosen] ^ SEED)


def _sketch(percent: int):
    """Set size, a hash of the whole set, and the hashes on which each text meets others."""
    half = BANDS * BAND_VALUES // 2
    factors = np.random.Generator(np.random.PCG64(7)).integers(0, 2**31, half, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def sketch(batches):
        for batch in small_batches(batches, "text"):
            row, hashes = shingles(batch.column("text"))
            size = np.bincount(row, minlength=len(batch))
            full = np.flatnonzero(size)
            whole, bands = np.zeros(len(batch), np.uint64), np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                first = (np.cumsum(size) - size)[full]
                whole[full] = mix(np.add.reduceat(mix(hashes ^ SEED), first) + size[full].astype(np.uint64))
                short, signature = (hashes >> np.uint64(32)).astype(np.uint32), np.empty((2 * half, len(full)), np.uint32)
                for i, factor in enumerate(factors):
                    moved = short * factor
                    moved ^= moved >> np.uint32(15)
                    signature[i], signature[half + i] = np.minimum.reduceat(moved, first), np.maximum.reduceat(moved, first)
                for band in range(BANDS):
                    key = np.full(len(full), band, np.uint64)
                    for value in signature[band::BANDS]:
                        key = mix(key * SEED + value)
                    bands[:, band] = key
            more_rows, more = _short_keys(row, hashes, size, percent)
            owner, keys = np.concatenate([np.repeat(full, BANDS), more_rows]), np.concatenate([bands.ravel(), more])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(batch)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("tag"), pa.array(size), pa.array(whole.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[np.argsort(owner, kind="stable")].view(np.int64)))],
                names=["doc_id", "tag", "n_shingles", "content", "bands"])
    return sketch


def _compare(percent: int):
    """Keep the pairs whose full shingle sets reach the similarity."""
    def compare(batches):
        for whole in batches:
            for batch in small_batches([whole], "text_a"):
                sets = [shingles(batch.column(c)) for c in ("text_a", "text_b")]
                size = sum(np.bincount(row, minlength=len(batch)) for row, _ in sets)
                keys = np.concatenate([mix(h + r.astype(np.uint64) * SEED) for r, h in sets])
                union = np.bincount(np.concatenate([r for r, _ in sets])[np.unique(keys, return_index=True)[1]], minlength=len(batch))
                linked = 100 * (size - union) >= percent * union
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("a", "b")], names=["a", "b"]).filter(pa.array(linked))
    return compare


def _compare_blocks(percent: int):
    """Keep the pairs between two blocks of texts whose full shingle sets reach the similarity."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [t.combine_chunks() for t in (left, right)]
        sets = [shingles(t["text"].combine_chunks()) if len(t) else (np.empty(0, np.int64), np.empty(0, np.uint64)) for t in sides]
        size = [np.bincount(row, minlength=len(t)) for (row, _), t in zip(sets, sides)]
        common, shared = np.intersect1d(sets[0][1], sets[1][1]), np.zeros((len(left), len(right)), np.float32)
        for start in range(0, len(common), 4096):
            part = common[start:start + 4096]
            held = []
            for (row, hashes), table in zip(sets, sides):
                at = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
                hit = part[at] == hashes
                held.append(np.zeros((len(table), len(part)), np.float32))
                held[-1][row[hit], at[hit]] = 1
            shared += held[0] @ held[1].T
        a, b = np.nonzero(100 * shared >= percent * (size[0][:, None] + size[1][None, :] - shared))
        return pa.table({"a": sides[0]["content"].take(pa.array(a)), "b": sides[1]["content"].take(pa.array(b))})
    return compare


def _links(members: DataFrame, texts: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Pairs of contents (a, b) whose similarity suffices; enough of them to connect all that belong together.

    ``members`` has a row (band, content, n_shingles) for each band that several contents share.
    """
    def verify(pairs: DataFrame) -> DataFrame:
        sides = [texts.select(F.col("content").alias(s), F.col("text").alias(f"text_{s}")) for s in ("a", "b")]
        return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(_compare(percent), "a long, b long")

    met = members.join(members.groupBy("band").agg(F.count("*").alias("met")), "band").groupBy("content").agg(F.sum("met").alias("met"))
    ranked = scratch.save("ranked", members.join(met, "content"))
    hubs = ranked.groupBy("band").agg(F.max(F.struct("met", "content", "n_shingles")).alias("hub"))
    near = ranked.join(hubs, "band").filter(
        f"content <> hub.content and 100 * least(n_shingles, hub.n_shingles) >= {percent} * greatest(n_shingles, hub.n_shingles)")
    pairs = near.groupBy(F.col("content").alias("a")).agg(F.max("hub").alias("hub")).select("a", F.col("hub.content").alias("b"))
    pairs = scratch.save("pairs", pairs)
    links = scratch.save("links", verify(pairs))

    labels = components(links, scratch, "joined").withColumnRenamed("node", "content")
    families = pairs.select(F.col("a").alias("content"), F.col("b").alias("family"))
    known = texts.select("content").join(labels, "content", "left").join(families, "content", "left").select(
        "content", F.coalesce("label", "content").alias("label"), F.coalesce("family", "content").alias("family"))
    known = scratch.save("known", known.join(known.groupBy("label").agg(F.count("*").alias("size")), "label"))
    family_sizes = known.groupBy("family").agg(F.count("*").alias("family_size"))
    placed = members.select("band", "content").join(known, "content").withColumn("rank", F.struct("size", "label"))
    others = placed.groupBy("band", F.col("family").alias("other")).agg(F.max("rank").alias("top"))
    crowded = others.groupBy("band").agg(F.count("*").alias("families"), F.max("top").alias("highest")).filter(F.col("families") > FEW_FAMILIES)
    crowd = scratch.save("crowd", placed.join(crowded, "band").select("band", "content", (F.col("rank") < F.col("highest")).alias("stray")))
    others = others.join(crowd, "band", "left_anti")
    strays = placed.select("band", "content", "rank").join(others, "band").filter("rank < top").select("content", "other").distinct()
    strays = scratch.save("strays", strays.join(family_sizes.withColumnsRenamed({"family": "other", "family_size": "other_size"}), "other"))

    few = strays.filter(F.col("other_size") <= SMALL).join(known.select(F.col("content").alias("b"), F.col("family").alias("other")), "other")
    more = verify(few.select(F.col("content").alias("a"), "b").filter("a <> b"))

    # Sets of similar texts differ in size by no more than the similarity, so they lie in the same class or in neighbouring ones.
    width = math.log(100 / percent) * (1 + 1e-9) + 1e-9
    sizes = members.select("content", F.floor(F.log("n_shingles") / width).alias("class")).distinct()
    large = strays.filter(F.col("other_size") > SMALL).select("content", "other").union(crowd.filter("stray").select("content", "band")).join(sizes, "content")
    large = large.withColumn("class", F.explode(F.array(*[F.col("class") + step for step in (-1, 0, 1)])))
    family = known.select("content", F.col("family").alias("other")).union(crowd.select("content", "band")).join(sizes, "content")
    count = lambda side, name: side.groupBy("other", "class").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    blocks = count(large, "stray_blocks").join(count(family, "own_blocks"), ["other", "class"])
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    mine = lambda count: F.pmod(F.xxhash64("content"), F.col(count))
    left = large.join(blocks, ["other", "class"]).select("content", "other", "class", mine("stray_blocks").alias("i"), every("own_blocks").alias("j"))
    right = family.join(blocks, ["other", "class"]).select("content", "other", "class", mine("own_blocks").alias("j"), every("stray_blocks").alias("i"))
    fresh = [F.col(c).alias(c) for c in ("other", "class", "i", "j", "content", "text")]
    sides = [side.join(texts, "content").select(*fresh).groupBy("other", "class", "i", "j") for side in (left, right)]
    return links.union(scratch.save("more", more.union(sides[0].cogroup(sides[1]).applyInArrow(_compare_blocks(percent), "a long, b long"))))


def group_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Component of near-duplicates for every row of ``docs`` (doc_id, text).

    Two texts are linked when their sets of five-word shingles have a similarity of at
    least ``percent`` / 100; shorter texts are one shingle, and texts without words are
    linked with nothing. Returns doc_id, tag (a hash of the text that, with doc_id, names
    the row), n_shingles, component_id (the smallest doc_id of the component), kept, and
    copy_of, the row (doc_id, tag) that stands for the component. Nulls count as the
    largest doc_id; rows with equal doc_id are judged by their own texts.
    """
    scratch = Scratch(docs.sparkSession, "near-copies")
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag"), "text")
    sketches = scratch.save("sketches", rows.mapInArrow(
        _sketch(percent), "doc_id long, tag long, n_shingles long, content long, bands array<long>"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "tag")
    sets = scratch.save("sets", sketches.filter("n_shingles > 0").groupBy("content").agg(
        F.min(order).alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    banded = sets.select("content", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = scratch.save("members", banded.join(shared, "band", "left_semi"))

    wanted = sets.join(members.select("content").distinct(), "content", "left_semi").select("content", F.struct("row.doc_id", "row.tag").alias("key"))
    texts = scratch.save("texts", rows.select(F.struct("doc_id", "tag").alias("key"), "text").join(wanted, "key").select("content", "text").dropDuplicates(["content"]))
    labels = components(_links(members, texts, scratch, percent), scratch, "linked").withColumnRenamed("node", "content")
    labelled = sets.select("content", "row").join(labels, "content", "left").withColumn("label", F.coalesce("label", "content"))
    heads = labelled.groupBy("label").agg(F.min("row").alias("head"))
    found = scratch.save("found", labelled.join(heads, "label").select("content", "head"))
    whole = sketches.select("doc_id", "tag", "n_shingles", "content").join(found, "content", "left")
    copy_of = F.coalesce(F.struct("head.doc_id", "head.tag"), F.struct("doc_id", "tag"))
    return whole.withColumn("copy_of", F.when(F.col("head").isNull(), F.struct("doc_id", "tag")).otherwise(copy_of)).select(
        "doc_id", "tag", "n_shingles", F.col("copy_of.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("copy_of.doc_id")).alias("kept"), "copy_of")


def drop_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest doc_id, with all its columns."""
    key = free_name(docs, "_key")
    groups = group_near_copies(docs, percent)
    dropped = groups.filter(~F.struct("doc_id", "tag").eqNullSafe(F.col("copy_of"))).select(F.struct("doc_id", "tag").alias(key))
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tag")))
    return keyed.join(dropped, key, "left_anti").dropDuplicates([key]).drop(key)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return group_near_copies(scan(spark, data_dir, "documents").select("doc_id", "text")).drop("tag", "copy_of")
