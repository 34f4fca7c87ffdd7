"""Rankings and counts: top vendors, top CVEs, per-vendor counts, catalogue counts.

Distinct counts per vendor are planned by Spark as two aggregation steps:
(vendor, cve) pairs are de-duplicated on a shuffle keyed by both columns,
then only per-vendor partial counts are shuffled by vendor, so a vendor
holding a large share of the links does not overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` (a bounded top-k) with rank 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def vendor_vulns(links: DataFrame) -> DataFrame:
    """Distinct linked CVEs per vendor."""
    return links.groupBy("vendor").agg(F.countDistinct("id_cve").alias("vulns"))


def top_vendors(links: DataFrame, k: int = TOP_K) -> DataFrame:
    """Vendors by distinct CVEs, ties by name descending; vendors without CVEs are not ranked."""
    order = [F.col("vulns").desc(), F.col("vendor").desc()]
    return _ranked(vendor_vulns(links), order, k).select("rank", "vendor", "vulns")


def week_window(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Midnight seven days before as_of's date, up to as_of itself."""
    start = dt.datetime.combine(as_of.date() - dt.timedelta(days=7), dt.time())
    return start, as_of


def published_in(state: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    col = F.col("published_date")
    return state.filter((col >= F.lit(start).cast("timestamp_ntz")) & (col <= F.lit(end).cast("timestamp_ntz")))


def top_vendors_weekly(state: DataFrame, links: DataFrame, as_of: dt.datetime, k: int = TOP_K) -> DataFrame:
    """The top-vendor ranking over CVEs published in the seven days up to as_of."""
    start, end = week_window(as_of)
    recent = published_in(state, start, end).select(F.col("cve_id").alias("id_cve"))
    return top_vendors(links.join(recent, "id_cve", "left_semi"), k)


def top_cves(state: DataFrame, as_of: dt.datetime, k: int = TOP_K) -> DataFrame:
    """Highest-scored CVEs published in the seven days up to as_of."""
    start, end = week_window(as_of)
    order = [F.col("cvss").desc(), F.col("published_date").desc(), F.col("cve_id").desc()]
    recent = published_in(state, start, end).select("cve_id", "cvss", "published_date")
    return _ranked(recent, order, k).select("rank", "cve_id", "cvss", "published_date")


def vendor_cve_counts(links: DataFrame, vendors: DataFrame | None = None) -> DataFrame:
    """Per vendor: link rows and distinct CVEs, 0 for a vendor without links."""
    counts = links.groupBy("vendor").agg(F.count(F.lit(1)).alias("n_links"),
                                         F.countDistinct("id_cve").alias("n_cves"))
    if vendors is None:
        return counts
    return (vendors.select("vendor").join(counts, "vendor", "left")
            .select("vendor", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("n_cves", F.lit(0)).cast("long").alias("n_cves")))


def previous_week(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Monday 00:00 of the week before as_of's week, and Monday 00:00 of as_of's week."""
    monday = dt.datetime.combine(as_of.date() - dt.timedelta(days=as_of.weekday()), dt.time())
    return monday - dt.timedelta(days=7), monday


def vendor_cve_counts_last_week(state: DataFrame, links: DataFrame, vendors: DataFrame,
                                as_of: dt.datetime) -> DataFrame:
    """Counts restricted to CVEs modified in the previous calendar week (both ends inclusive)."""
    start, end = previous_week(as_of)
    col = F.col("last_modified_date")
    in_week = state.filter(col.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")))
    week_links = links.join(in_week.select(F.col("cve_id").alias("id_cve")), "id_cve", "left_semi")
    return vendor_cve_counts(week_links, vendors)


def approx_vendor_cve_counts(links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct CVEs per vendor; repeats cannot inflate it."""
    return links.groupBy("vendor").agg(F.approx_count_distinct("id_cve", rsd).cast("double").alias("approx_cves"))


def catalog_counts(state: DataFrame, links: DataFrame) -> DataFrame:
    """One row: CVEs in the state, distinct vendors and distinct (vendor, product) pairs."""
    n_cves = state.agg(F.count(F.lit(1)).alias("n_cves"))
    n_vendors = links.agg(F.countDistinct("vendor").alias("n_vendors"))
    n_products = links.agg(F.countDistinct("vendor", "product").alias("n_products"))
    return n_cves.crossJoin(n_vendors).crossJoin(n_products)


def os_facets(tags: DataFrame) -> DataFrame:
    """OS types in use with their OS names (bounded by the fixed rule list)."""
    return tags.groupBy("os_type").agg(F.array_sort(F.collect_set("os_name")).alias("names"))
