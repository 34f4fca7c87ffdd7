"""Counts and mean scores by publication year, operating-system type and severity band, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.functions.display import cvss_band
from vulnlake.operators.sizing import hinted

NO_TYPE = "none"


def _counted(cves: DataFrame, *keys: str) -> DataFrame:
    """CVEs, scored CVEs and summed scores per combination of ``keys``: few rows, whatever the input."""
    scored = F.col("cvss") > 0
    return cves.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if(scored).alias("n_scored"),
                                   F.sum(F.when(scored, F.col("cvss"))).alias("total"))


def yearly_statistics(state: DataFrame, links: DataFrame, tags: DataFrame, small: bool = True) -> DataFrame:
    """One row per combination of year, os_type and band that has CVEs; null stands for all of them.

    A CVE counts under each operating-system type of its products (``none`` without any), and
    once where all types are taken together. Therefore CVEs are counted with and without their
    types, and only these counts are added up to subtotals. Unscored CVEs are left out of the mean.
    """
    cves = state.select("cve_id", F.year("published_date").alias("year"), cvss_band(F.col("cvss")).alias("band"), "cvss")
    types = (links.select(F.col("id_cve").alias("cve_id"), "vendor", "product")
             .join(hinted(tags.select("vendor", "product", "os_type"), small), ["vendor", "product"])
             .select("cve_id", "os_type").distinct())
    typed = cves.join(types, "cve_id", "left").withColumn("os_type", F.coalesce("os_type", F.lit(NO_TYPE)))
    by_type = _counted(typed, "year", "os_type", "band")
    by_all = _counted(cves, "year", "band").withColumn("os_type", F.lit(None).cast("string"))
    mean = F.try_divide(F.sum("total"), F.sum("n_scored"))
    sets = [["year", "os_type", "band"], ["year", "os_type"], ["os_type", "band"], ["os_type"]]
    return by_type.unionByName(by_all).groupingSets(sets, "year", "os_type", "band").agg(
        F.sum("n").alias("n_cves"), mean.alias("mean_cvss"))
