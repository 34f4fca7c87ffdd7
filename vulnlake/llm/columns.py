"""Column expressions and table scans shared by the text operators."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space that separates words: space and the five ASCII control characters from tab to carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have yet, starting with ``name``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def set_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text and one struct ``row`` with all other columns, whose names then clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("row"))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The opposite of :func:`set_aside`: ``columns`` in their order, with the text as it is now."""
    return docs.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that the result does not depend on a locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The lower-cased words of a text; an empty array for a null, empty or blank text."""
    parts = F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_GAP)
    return F.filter(parts, lambda w: w != "")


def shingle_hashes(text: Column, width: int = 5) -> Column:
    """Distinct hashes of all runs of ``width`` lower-cased words; one of all words if there are fewer, none without words."""
    def runs(parts: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(parts) - width + 1, F.lit(1)))
        return F.when(F.size(parts) == 0, F.array().cast("array<bigint>")).otherwise(
            F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(parts, i, width)))))
    return with_value(words(text), runs)


def with_value(value: Column, use) -> Column:
    """Apply ``use`` to a value that is computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def range_bounds(keys: DataFrame, key: str, parts: int) -> list[int]:
    """Ascending keys that cut a table into about ``parts`` equal ranges, from the 32 x ``parts`` keys of smallest hash."""
    sample = sorted(r[0] for r in keys.select(key).orderBy(F.xxhash64(key), key).limit(32 * parts).collect())
    return sorted({sample[i * len(sample) // parts] for i in range(1, parts)}) if sample else []


def range_index(key: Column, bounds: list[int]) -> Column:
    """Number of the range that holds ``key``, from 0."""
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= key)) if bounds else F.lit(0)


def totals(rows: DataFrame, measure, kind: str) -> dict[int, float]:
    """Sums over all rows of the arrays that ``measure`` makes of each batch, by flat position; zeros may be left out.

    A task adds up its own batches, Spark adds up the tasks, and as many numbers as one
    array holds reach the driver.
    """
    def add_up(batches):
        total = None
        for batch in batches:
            part = measure(batch).ravel()
            total = part if total is None else total + part
        if total is not None:
            cell = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "total"])

    return dict(rows.mapInArrow(add_up, f"cell long, total {kind}").groupBy("cell").agg(F.sum("total")).toArrow().to_pandas().itertuples(index=False))
