"""Removal of passages of whole lines that repeat across the corpus.

Every line opens a window: the fewest lines from there on that have enough bytes to be
judged. Another window closes at it. Each repeated passage is covered by the windows
inside it, and a window depends on its own lines only, so a passage is found wherever it
stands in a document. A long line is a window of its own and does not count towards the
bytes of others, so a few short words beside it are left alone. Windows whose hash occurs
more than once are compared byte by byte, by grouping on their text; the first copy stays
and later ones are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnlake.llm.columns import free_name, scan
from vulnlake.llm.hashing import SpanHashes, joined_bytes, small_batches
from vulnlake.session import Scratch

WINDOW = "hash long, id long, tag int, start int, end int"


def _windows(least_bytes: int, long_line: int):
    def windows(batches):
        for batch in small_batches(batches, "text", 1 << 20):
            data, bounds = joined_bytes(batch.column("text"))
            cuts = np.union1d(np.flatnonzero(data == 10) + 1, bounds)
            if len(cuts) < 2:
                continue
            start, end = cuts[:-1], cuts[1:]
            row = np.searchsorted(bounds, start, side="right") - 1
            end = end - (data[end - 1] == 10)
            long = end - start >= long_line
            short = np.flatnonzero(~long)
            # Bytes of the short lines before each short line, each with a line end; a window has one line end less.
            total = np.append(0, np.cumsum((end - start)[short] + 1))
            opens, closes = (np.searchsorted(row[short], row[short], side=side) for side in ("left", "right"))
            n = np.arange(len(short))
            last = np.searchsorted(total, total[:-1] + least_bytes + 1) - 1
            first = np.searchsorted(total, total[1:] - least_bytes - 1, side="right") - 1
            ahead, back = last < closes, first >= opens
            # A window that closes at a line is new unless the one that opens at its first line closes there too.
            back[back] = last[first[back]] != n[back]
            alone = np.flatnonzero(long)
            first = np.concatenate([alone, short[ahead], short[first[back]]])
            last = np.concatenate([alone, short[last[ahead]], short[back]])
            order = np.argsort(first, kind="stable")
            start, end, row = start[first[order]], end[last[order]], row[first[order]]
            yield pa.RecordBatch.from_arrays([
                pa.array(SpanHashes(data).spans(start, end).view(np.int64)), batch.column("id").take(pa.array(row)), batch.column("tag").take(pa.array(row)),
                pa.array((start - bounds[row]).astype(np.int32)), pa.array((end - bounds[row]).astype(np.int32))],
                names=["hash", "id", "tag", "start", "end"])
    return windows


def _passages(batches):
    """The bytes of each window."""
    for batch in batches:
        rows = []
        for doc_id, tag, text, windows in zip(*(batch.column(c).to_pylist() for c in ("id", "tag", "text", "windows"))):
            data = text.encode()
            rows += [(data[w["start"]:w["end"]], doc_id, tag, w["start"], w["end"]) for w in windows]
        kinds = {"passage": pa.binary(), "id": pa.int64(), "tag": pa.int32(), "start": pa.int32(), "end": pa.int32()}
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds.values())], names=list(kinds))


def _merged(cuts: list[dict] | None) -> list[dict] | None:
    """Ordered stretches of lines, with those that overlap or follow each other joined."""
    stretches = []
    for cut in cuts or []:
        if stretches and cut["start"] <= stretches[-1]["end"] + 1:
            stretches[-1]["end"] = max(stretches[-1]["end"], cut["end"])
        else:
            stretches.append(dict(cut))
    return stretches or None


def _without(text: str | None, cuts: list[dict] | None) -> str | None:
    """The text without the given lines; the line end behind each removed stretch goes with it."""
    if not cuts:
        return text
    data, at, kept = text.encode(), 0, []
    for cut in cuts:
        kept.append(data[at:cut["start"]])
        at = cut["end"] + 1
    return b"".join([*kept, data[at:]]).decode()


def drop_repeated_lines(docs: DataFrame, least_bytes: int = 100, long_line: int = 200) -> DataFrame:
    """Remove passages that stand earlier in the corpus from the texts of ``docs`` (doc_id, text, ...).

    Of a passage of whole lines that stands earlier, every line of at least ``long_line``
    bytes goes, and so do the shorter lines if they have ``least_bytes`` bytes together.
    Earlier means in a row with a smaller doc_id (nulls come last) or before in the same
    text, where the first copy itself is not cut. All rows and columns are kept, with the
    shortened text and a column ``removed`` of (start, end) byte stretches; null texts stay
    null, and a text may become empty. Repeated rows are treated alike.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    docs = docs.drop("removed")
    own_id, own_tag = free_name(docs, "_id"), free_name(docs, "_tag")
    keyed = docs.withColumns({own_id: F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), own_tag: F.hash(F.coalesce("text", F.lit("")))})
    rows = keyed.select(F.col(own_id).alias("id"), F.col(own_tag).alias("tag"), "text")
    windows = scratch.save("windows", rows.mapInArrow(_windows(least_bytes, long_line), WINDOW))
    # Both lists of repeats are written before the join, so that adaptive execution can split a very common key.
    shared = scratch.save("shared", windows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash"))
    open_windows = windows.join(shared, "hash", "left_semi").groupBy("id", "tag").agg(F.collect_set(F.struct("start", "end")).alias("windows"))
    passages = scratch.save("passages", rows.join(open_windows, ["id", "tag"]).select("id", "tag", "text", "windows").mapInArrow(
        _passages, "passage binary, id long, tag int, start int, end int"))
    place = F.struct("id", "tag", "start")
    first = scratch.save("first", passages.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    later = passages.join(first, "passage").filter(F.col("first") < place)
    # In the text of the first copy, a later one that overlaps it is cut only behind it.
    behind = F.when((F.col("first.id") == F.col("id")) & (F.col("first.tag") == F.col("tag")), F.col("first.start") + F.col("end") - F.col("start") + 1)
    later = later.withColumn("start", F.greatest("start", behind))
    cuts = scratch.save("cuts", later.groupBy(F.col("id").alias(own_id), F.col("tag").alias(own_tag)).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed")))

    def shorten(batches):
        for batch in batches:
            removed = [_merged(c) for c in batch.column("removed").to_pylist()]
            text = [_without(t, c) for t, c in zip(batch.column("text").to_pylist(), removed)]
            for name, values, kind in (("text", text, pa.string()), ("removed", removed, batch.schema.field("removed").type)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, kind))
            yield batch

    marked = keyed.join(cuts, [own_id, own_tag], "left").select(*[F.col(f"`{c}`") for c in docs.columns], "removed")
    return marked.mapInArrow(shorten, T.StructType(list(marked.schema)))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return drop_repeated_lines(scan(spark, data_dir, "documents").select("doc_id", "text"))
