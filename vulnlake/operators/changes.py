"""Differences between two states of a table or of its links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.schemas import CVE_COLUMNS


# Columns with long values, of which only digests need to meet.
LONG_COLUMNS = ("description", "reference_links")


def differing_columns(old: Column, new: Column, names: Sequence[str]) -> Column:
    """The names of the fields in which two structs differ, in ascending order; two nulls are equal."""
    changed = [F.when(~old[n].eqNullSafe(new[n]), F.lit(n)) for n in sorted(names)]
    return F.array_compact(F.array(*changed))


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """CVEs of ``new`` that ``old`` lacks ('added') or holds with other values ('changed').

    Returns cve_id, change, changed_columns (empty for 'added'), old_cvss and new_cvss.
    Descriptions and reference links are compared by their SHA-256 digests.
    """
    values = [c for c in CVE_COLUMNS if c != "cve_id"]
    compared = [F.unhex(F.sha2(F.to_json(F.struct(c)), 256)).alias(c) if c in LONG_COLUMNS else F.col(c) for c in values]
    before, after = (t.select("cve_id", F.struct(*compared).alias(side)) for t, side in ((old, "_old"), (new, "_new")))
    known = F.col("_old").isNotNull()
    pairs = after.join(before, "cve_id", "left").withColumn(
        "changed_columns", F.when(known, differing_columns(F.col("_old"), F.col("_new"), values))
        .otherwise(F.array().cast("array<string>")))
    return pairs.filter(~known | (F.size("changed_columns") > 0)).select(
        "cve_id", F.when(known, "changed").otherwise("added").alias("change"), "changed_columns",
        F.col("_old.cvss").alias("old_cvss"), F.col("_new.cvss").alias("new_cvss"))


def link_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row of either link table with a ``status``: kept, added or removed."""
    sides = old.select("*", F.lit(1).alias("_side")).unionByName(new.select("*", F.lit(2).alias("_side")))
    seen = sides.groupBy(*old.columns).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
    status = F.when(F.col("_first") == 2, "added").when(F.col("_last") == 1, "removed").otherwise("kept")
    return seen.select(*old.columns, status.alias("status"))
