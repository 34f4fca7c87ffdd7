"""Link traversals: CVE sets per vendor, product and OS; weaknesses and patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnlake.functions.display import summary
from vulnlake.operators.sizing import hinted


def cves_by_vendor(links: DataFrame) -> DataFrame:
    """Distinct (vendor, cve_id) over the product links."""
    return links.select("vendor", F.col("id_cve").alias("cve_id")).distinct()


def cves_by_product(links: DataFrame) -> DataFrame:
    """Distinct (vendor, product, cve_id); products are (vendor, product) pairs."""
    return links.select("vendor", "product", F.col("id_cve").alias("cve_id")).distinct()


def cves_by_os(links: DataFrame, tags: DataFrame, small: bool = True) -> DataFrame:
    """Distinct (os_name, cve_id) for CVEs linked to a product tagged with the OS.

    Tags are bounded by the rule list; ``small`` (the checked size of that
    list) decides whether they are broadcast.
    """
    return (links.join(hinted(tags.select("vendor", "product", "os_name"), small), ["vendor", "product"])
            .select("os_name", F.col("id_cve").alias("cve_id")).distinct())


def cwes_for_cves(cve_cwe: DataFrame, cwe: DataFrame) -> DataFrame:
    """Each link whose CWE exists, repeats kept, with the CWE's name and description.

    Descriptions may be long, so Spark decides by their size whether to broadcast them.
    """
    return (cve_cwe.join(cwe, cve_cwe["id_cwe"] == cwe["cwe_id"])
            .select(F.col("id_cve").alias("cve_id"), "cwe_id", "name", "description"))


def capecs_for_cwes(cwe_capec: DataFrame, capec: DataFrame, small: bool = True) -> DataFrame:
    """Each CWE-to-pattern link whose pattern exists, repeats kept, with the pattern name."""
    return (cwe_capec.join(hinted(capec.select("capec_id", "name"), small),
                           cwe_capec["id_capec"] == capec["capec_id"])
            .select(F.col("id_cwe").alias("cwe_id"), "capec_id", "name"))


def cwe_details(cwe: DataFrame, capecs: DataFrame) -> DataFrame:
    """Every CWE with its distinct patterns sorted by capec_id; empty when it has none."""
    patterns = (capecs.groupBy("cwe_id")
                .agg(F.array_sort(F.collect_set(F.struct("capec_id", "name"))).alias("patterns")))
    return (cwe.join(patterns, "cwe_id", "left")
            .select("cwe_id", "name", "description",
                    F.coalesce("patterns", F.array().cast("array<struct<capec_id:string,name:string>>"))
                    .alias("patterns")))


def products_for_vendors(links: DataFrame) -> DataFrame:
    return links.select("vendor", "product").distinct()


def products_for_os(tags: DataFrame) -> DataFrame:
    return tags.select("os_name", "os_type", "vendor", "product")


def cves_in_toplist(state: DataFrame, top: DataFrame) -> DataFrame:
    """CVEs of the state present in the stored top list (a bounded, ten-row list)."""
    return state.join(F.broadcast(top.select("cve_id").distinct()), "cve_id", "left_semi")


def cve_details(state: DataFrame, cwes: DataFrame, capecs: DataFrame, links: DataFrame,
                tags: DataFrame, small: bool = True) -> DataFrame:
    """Per CVE: sorted distinct CWEs, their patterns, affected products and OS names."""
    empty_s = F.array().cast("array<string>")
    cve_cwes = cwes.select("cve_id", "cwe_id").distinct()
    cwe_list = cve_cwes.groupBy("cve_id").agg(F.array_sort(F.collect_list("cwe_id")).alias("cwes"))
    capec_list = (cve_cwes.join(capecs.select("cwe_id", "capec_id"), "cwe_id")
                  .select("cve_id", "capec_id").distinct()
                  .groupBy("cve_id").agg(F.array_sort(F.collect_list("capec_id")).alias("capecs")))
    prod = links.select(F.col("id_cve").alias("cve_id"), "vendor", "product", "version").distinct()
    prod_list = prod.groupBy("cve_id").agg(
        F.array_sort(F.collect_list(F.struct("vendor", "product", "version"))).alias("products"))
    os_list = (prod.join(hinted(tags.select("vendor", "product", "os_name"), small), ["vendor", "product"])
               .select("cve_id", "os_name").distinct()
               .groupBy("cve_id").agg(F.array_sort(F.collect_list("os_name")).alias("os_names")))
    empty_p = F.array().cast("array<struct<vendor:string,product:string,version:string>>")
    return (state.select("cve_id")
            .join(cwe_list, "cve_id", "left").join(capec_list, "cve_id", "left")
            .join(prod_list, "cve_id", "left").join(os_list, "cve_id", "left")
            .select("cve_id", F.coalesce("cwes", empty_s).alias("cwes"),
                    F.coalesce("capecs", empty_s).alias("capecs"),
                    F.coalesce("products", empty_p).alias("products"),
                    F.coalesce("os_names", empty_s).alias("os_names")))


def vendor_pages(state: DataFrame, links: DataFrame, order: list[Column], recent: int = 10) -> DataFrame:
    """Per vendor: its number of CVEs, its products with theirs, and its ``recent`` first CVEs in ``order``.

    The recent CVEs are ranked on narrow rows, and Spark cuts each partition to the first few
    of every vendor before the shuffle, so a vendor with very many CVEs fills no task.
    Descriptions are attached to what is left.
    """
    sets = cves_by_vendor(links)
    totals = sets.groupBy("vendor").agg(F.count(F.lit(1)).alias("n_cves"))
    per_product = cves_by_product(links).groupBy("vendor", "product").agg(F.count(F.lit(1)).alias("n_cves"))
    products = per_product.groupBy("vendor").agg(F.array_sort(F.collect_list(F.struct("product", "n_cves"))).alias("products"))
    dated = sets.join(state.select("cve_id", "last_modified_date", "published_date"), "cve_id")
    place = F.row_number().over(Window.partitionBy("vendor").orderBy(*order))
    first = dated.withColumn("_place", place).filter(F.col("_place") <= recent).select("vendor", "cve_id", "_place")
    shown = F.struct("_place", "cve_id", summary(F.col("description")).alias("summary"), "cvss", "published_date", "last_modified_date")
    listed = first.join(state, "cve_id").groupBy("vendor").agg(F.array_sort(F.collect_list(shown)).alias("_rows"))
    return totals.join(products, "vendor").join(listed, "vendor", "left").select(
        "vendor", "n_cves", "products",
        F.transform(F.coalesce("_rows", F.array()), lambda r: r.dropFields("_place")).alias("recent_cves"))


def attack_patterns_by_vendor(state: DataFrame, links: DataFrame, cwes: DataFrame, capecs: DataFrame) -> DataFrame:
    """Per vendor and attack pattern: the CVEs that lead from one to the other, and their highest score.

    ``cwes`` and ``capecs`` are the results of :func:`cwes_for_cves` and :func:`capecs_for_cwes`.
    Each CVE is reduced to its distinct patterns before it meets its vendors, so a path through
    several products or weaknesses is never written out and a plain count is exact.
    """
    patterns = (cwes.select("cve_id", "cwe_id").distinct().join(capecs.distinct(), "cwe_id")
                .select("cve_id", "capec_id", "name").distinct()
                .join(state.select("cve_id", F.coalesce("cvss", F.lit(0.0)).alias("cvss")), "cve_id"))
    return (cves_by_vendor(links).join(patterns, "cve_id").groupBy("vendor", "capec_id", "name")
            .agg(F.count(F.lit(1)).alias("n_cves"), F.max("cvss").alias("max_cvss")))
