"""Jobs over the weakness (CWE) and attack-pattern (CAPEC) catalogues."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions.lists import pack_list, unpack_list
from vulnlake.operators import relations, search, weakness
from vulnlake.operators.ordering import number_rows_within
from vulnlake.operators.paging import page
from vulnlake.plans.context import Catalog, browsing_catalog
from vulnlake.session import materialize
from vulnlake.sources import xml_catalogs
from vulnlake.sources.store import warehouse_for


def read_cwe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete weakness entries plus the two placeholder weaknesses."""
    return Catalog(spark, data_dir).cwe


def read_capec_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack patterns with flattened description, prerequisites and mitigations."""
    return Catalog(spark, data_dir).capec


def extract_cwe_capec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern-to-weakness links of known weaknesses, repeats kept."""
    return Catalog(spark, data_dir).cwe_capec


def load_weakness_catalogs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The CWE table; with a warehouse the CWE, CAPEC and link tables are published
    together (before any CVE load that links to weaknesses)."""
    cat = Catalog(spark, data_dir)
    wh = warehouse_for(spark, warehouse)
    if wh is None:
        return cat.cwe
    version = wh.publish({"cwe": cat.cwe, "capec": cat.capec, "cwe_capec": cat.cwe_capec},
                         based_on=wh.current())
    return wh.read("cwe", version)


def load_xml_catalogs(spark: SparkSession, weaknesses: str, patterns: str, warehouse: str | None = None) -> DataFrame:
    """Both catalogues from their published XML documents, as one list of entries.

    ``weaknesses`` and ``patterns`` are the paths of the documents. With a warehouse the CWE, CAPEC
    and link tables are published together. Each attack pattern lists its known weaknesses in order.
    """
    cwe = materialize(weakness.read_cwe_catalog(xml_catalogs.read_weaknesses(spark, weaknesses)), "cwe")
    rows = materialize(weakness.read_capec_catalog(xml_catalogs.read_attack_patterns(spark, patterns)), "capec")
    wh = warehouse_for(spark, warehouse)
    if wh is not None:
        wh.publish({"cwe": cwe, "capec": weakness.capec_table(rows), "cwe_capec": weakness.extract_cwe_capec(rows, cwe)}, based_on=wh.current())
    related = (rows.select("capec_id", F.posexplode("related_weaknesses").alias("pos", "id"))
               .withColumn("cwe_id", F.concat(F.lit("CWE-"), "id")).join(cwe.select("cwe_id"), "cwe_id")
               .groupBy("capec_id").agg(F.array_sort(F.collect_list(F.struct("pos", "cwe_id"))).alias("_known")))
    texts = F.lit(None).cast("array<string>")
    weakness_rows = cwe.select(F.lit("cwe").alias("kind"), F.col("cwe_id").alias("id"), "name", "description",
                               texts.alias("prerequisites"), texts.alias("mitigations"), texts.alias("cwe_ids"))
    pattern_rows = rows.join(related, "capec_id", "left").select(
        F.lit("capec").alias("kind"), F.col("capec_id").alias("id"), "name", "description", "prerequisites", "mitigations",
        F.coalesce(F.col("_known.cwe_id"), F.array().cast("array<string>")).alias("cwe_ids"))
    return weakness_rows.unionByName(pattern_rows)


def cwes_for_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each CVE's weakness links with the weakness name and description."""
    cat = browsing_catalog(spark, data_dir)
    return relations.cwes_for_cves(cat.cve_cwe, cat.cwe)


def capecs_for_cwes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weakness's attack patterns, repeats kept."""
    cat = Catalog(spark, data_dir)
    return relations.capecs_for_cwes(cat.cwe_capec, cat.capec, cat.catalogues_small)


def cwe_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weakness with its sorted patterns (empty when none), for the detail view."""
    cat = Catalog(spark, data_dir)
    return relations.cwe_details(cat.cwe, relations.capecs_for_cwes(cat.cwe_capec, cat.capec, cat.catalogues_small))


CWE_KEYWORDS = ["tes", "Injection", " cwe-79", "NVD", "100%"]


def search_cwes(spark: SparkSession, data_dir: str, keywords: Sequence[str] = CWE_KEYWORDS) -> DataFrame:
    """Weakness search: id lookup or a case-insensitive match on name or description."""
    cwe = Catalog(spark, data_dir).cwe
    parts = []
    for kw in keywords:
        rows, _ = search.search_cwes(cwe, kw)
        parts.append(rows.withColumn("keyword", F.lit(kw)))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    out = number_rows_within(union, "keyword", [F.col("cwe_id").desc()], "pos")
    return out.select("keyword", "pos", "cwe_id")


# (case_id, page, size, keyword)
CWE_PAGE_CASES = [(1, 1, 20, None), (2, 5, 40, None), (3, 1, 10, "injection"), (4, 1000, 20, None)]


def page_cwes(spark: SparkSession, data_dir: str, cases=CWE_PAGE_CASES) -> DataFrame:
    """Pages of the weakness list in id order, or of a weakness search."""
    cwe = Catalog(spark, data_dir).cwe
    parts = []
    for c, p, s, kw in cases:
        if kw:
            rows, order = search.search_cwes(cwe, kw)
        else:
            rows, order = cwe, [F.col("cwe_id").asc()]
        parts.append(page(rows, order, p, s, with_total=False)
                     .select(F.lit(c).cast("int").alias("case_id"), "pos", "cwe_id", "name"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def pack_unpack_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference, prerequisite and mitigation lists packed to pipe-joined text and back."""
    cat = browsing_catalog(spark, data_dir, materialize=False)
    lists = (cat.state.select(F.lit("reference_links").alias("kind"), F.col("cve_id").alias("owner_id"),
                              F.col("reference_links").alias("items"))
             .unionByName(cat.capec.select(F.lit("prerequisites").alias("kind"),
                                           F.col("capec_id").alias("owner_id"),
                                           F.col("prerequisites").alias("items")))
             .unionByName(cat.capec.select(F.lit("mitigations").alias("kind"),
                                           F.col("capec_id").alias("owner_id"),
                                           F.col("mitigations").alias("items"))))
    packed = lists.select("kind", "owner_id", pack_list(F.col("items")).alias("packed"))
    return packed.select("kind", "owner_id", "packed", unpack_list(F.col("packed")).alias("unpacked"))
