"""Table maintenance: version resolution, the daily upsert, insert-new and update.

The reference behaviour is a sequential loop over feed items. Here it is one
window over each CVE's items in merge order: for the changed-date rule the
current row's date after any item equals that item's date, so an item
updates exactly when its date differs (null-safe) from its predecessor's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.operators.normalize import VALID
from vulnlake.schemas import CVE_COLUMNS

INSERT, UPDATE, UNCHANGED = "insert", "update", "unchanged"
# Merge order of items: fetch day, feed precedence, position; then the rest of the item key.
MERGE_ORDER = ["fetch_date", "feed_rank", "item_pos", "fetched_at", "feed"]
POLICIES = ("date_changed", "newer")


def merge_order() -> list[Column]:
    return [F.col(c).asc() for c in MERGE_ORDER]


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct item, with ``copies`` = how many times it was delivered.

    Copies are equal in every column. They are counted where all items of their CVE
    meet, so that whatever is done per CVE next needs no second shuffle of whole items.
    """
    return rows.repartition("cve_id").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def resolve_versions(normalized: DataFrame, policy: str = "date_changed") -> DataFrame:
    """Valid, non-rejected items with an ``action`` each (insert / update / unchanged)
    and ``is_final`` marking the row that holds each CVE's final version.

    ``policy="date_changed"`` updates when the calendar date of the
    modification differs from the current row's (same-day edits are missed,
    older data can win); ``policy="newer"`` only when strictly newer.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown merge policy {policy!r}")
    items = collapse_copies(normalized.filter(F.col("status") == VALID))
    w = Window.partitionBy("cve_id").orderBy(*merge_order())
    rn = F.row_number().over(w)
    if policy == "date_changed":
        changed = ~F.col("modified_date").eqNullSafe(F.lag("modified_date").over(w))
    else:
        newest_before = F.max("last_modified_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
        changed = F.col("last_modified_date").isNotNull() & (
            newest_before.isNull() | (F.col("last_modified_date") > newest_before))
    acted = items.withColumn("action", F.when(rn == 1, INSERT).when(changed, UPDATE).otherwise(UNCHANGED))
    applied_no = F.when(F.col("action") != UNCHANGED, F.col("_rn"))
    whole = Window.partitionBy("cve_id")
    return (acted.withColumn("_rn", rn)
            .withColumn("is_final", F.col("_rn") == F.max(applied_no).over(whole))
            .drop("_rn"))


def state_from_versions(versions: DataFrame) -> DataFrame:
    """The CVE state: each CVE's final version, one row per cve_id."""
    return versions.filter("is_final").select(*CVE_COLUMNS)


def inserting_items(versions: DataFrame) -> DataFrame:
    """The item that inserted each CVE; its links are the CVE's links."""
    return versions.filter(F.col("action") == INSERT)


def first_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The first row per key in ``order``, by a partially aggregated min-by
    (a hot key is reduced map-side, never gathered whole into one task)."""
    payload = [c for c in rows.columns if c not in key]
    picked = rows.groupBy(*key).agg(
        F.min_by(F.struct(*payload), F.struct(*order)).alias("_first"))
    return picked.select(*key, *[F.col("_first")[c].alias(c) for c in payload])


def last_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    payload = [c for c in rows.columns if c not in key]
    picked = rows.groupBy(*key).agg(
        F.max_by(F.struct(*payload), F.struct(*order)).alias("_last"))
    return picked.select(*key, *[F.col("_last")[c].alias(c) for c in payload])


def insert_new(target: DataFrame, batch: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """Append ``batch`` to ``target``; on a key conflict the stored row wins.

    Within the batch the first row per key (in ``order``) is the candidate.
    """
    candidates = first_per_key(batch, key, order) if order else batch.dropDuplicates(key)
    fresh = candidates.join(target.select(*key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def update_rows(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Replace every non-key column of known rows; unknown keys are ignored.

    ``updates`` must hold at most one row per key.
    """
    kept = target.join(updates.select(*key), key, "left_anti")
    replaced = updates.select(*target.columns).join(target.select(*key), key, "left_semi")
    return kept.unionByName(replaced)


def earliest_fetch_date(normalized: DataFrame) -> DataFrame:
    return normalized.agg(F.min("fetch_date").alias("_day"))


def latest_fetch_date(normalized: DataFrame) -> DataFrame:
    return normalized.agg(F.max("fetch_date").alias("_day"))


def on_day(normalized: DataFrame, day: DataFrame) -> DataFrame:
    """Rows of one fetch day, the day given as a one-row frame (broadcast)."""
    return normalized.join(F.broadcast(day), F.col("fetch_date") == F.col("_day")).drop("_day")


def after_day(normalized: DataFrame, day: DataFrame) -> DataFrame:
    return normalized.join(F.broadcast(day), F.col("fetch_date") > F.col("_day")).drop("_day")


def initial_versions(normalized: DataFrame) -> DataFrame:
    """Items of the earliest fetch day; the first valid item per CVE inserts it,
    later ones are ignored."""
    first_day = on_day(normalized, earliest_fetch_date(normalized))
    valid = first_day.filter(F.col("status") == VALID)
    return first_per_key(valid, ["cve_id"], MERGE_ORDER)


def initial_state(normalized: DataFrame) -> DataFrame:
    return initial_versions(normalized).select(*CVE_COLUMNS)
