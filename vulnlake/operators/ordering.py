"""Positions in a total order without funnelling rows through one task.

A window without ``partitionBy`` sorts the whole input in a single task. Here
the rows are range-partitioned on the sort key instead, numbered inside each
partition, and shifted by the sizes of the partitions before them; only the
per-partition counts (one row per partition) meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no",
                num_partitions: int | None = None) -> DataFrame:
    """Add 1-based global row numbers in ``order`` (which must be a total order).

    The range-partitioned rows are written once, each with its partition and
    its place there. Counts and numbers both come from those files: a second
    range shuffle would sample bounds of its own and cut the rows elsewhere.
    """
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ranged.select("*", F.spark_partition_id().alias("_pid"),
                                       F.monotonically_increasing_id().alias("_mid")), "numbered")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + 1)
            .drop("_pid", "_mid", "_off"))


def number_rows_within(df: DataFrame, group_col: str, order: list[Column], name: str = "pos",
                       num_partitions: int | None = None) -> DataFrame:
    """1-based positions restarting for each value of a low-cardinality ``group_col``
    (such as a case id); the groups themselves may be arbitrarily large."""
    numbered = number_rows(df, [F.col(group_col).asc()] + order, "_g", num_partitions)
    firsts = numbered.groupBy(group_col).agg(F.min("_g").alias("_g0"))
    return (numbered.join(F.broadcast(firsts), group_col)
            .withColumn(name, F.col("_g") - F.col("_g0") + 1)
            .drop("_g", "_g0"))


def dense_rank_rows(df: DataFrame, key_cols: list[str], name: str = "seq",
                    num_partitions: int | None = None) -> DataFrame:
    """Dense rank (from 1) of each row by ``key_cols`` ascending; equal keys share a rank."""
    keys = df.select(*key_cols).distinct()
    ranked = number_rows(keys, [F.col(c).asc() for c in key_cols], name, num_partitions)
    return df.join(ranked, [df[c].eqNullSafe(ranked[c]) for c in key_cols]).select(
        df["*"], ranked[name])


def page_bounds(page: int, size: int) -> tuple[int, int] | None:
    """1-based (first, last) positions of a page, or None for a page below 1 or size below 1."""
    if page < 1 or size < 1:
        return None
    return (page - 1) * size + 1, page * size
