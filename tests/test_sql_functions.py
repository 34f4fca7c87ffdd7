"""The SQL surface returns what the DataFrame operators return."""

from pyspark.sql import functions as F

from vulnlake.operators import rankings, relations
from vulnlake.plans.context import Catalog
from vulnlake.plans.sql_functions import register_catalog


def ids(df, col="cve_id"):
    return sorted(r[col] for r in df.collect())


def test_table_functions_match_operators(spark, sf001):
    cat = Catalog(spark, sf001)
    views = register_catalog(spark, cat)
    assert {"cve", "cve_product", "cwe", "capec", "subscription"} <= set(views)
    top = spark.sql("SELECT vendor, vulns FROM top_vendors(10)").collect()
    want = rankings.top_vendors(cat.links).orderBy("rank").collect()
    assert sorted((r["vendor"], r["vulns"]) for r in top) == sorted((r["vendor"], r["vulns"]) for r in want)
    by_vendor = relations.cves_by_vendor(cat.links).filter(F.col("vendor") == "helixor")
    assert ids(spark.sql("SELECT * FROM cves_by_vendor('helixor')")) == ids(by_vendor)
    by_os = relations.cves_by_os(cat.links, cat.tags).filter(F.col("os_name") == "Helix OS")
    assert ids(spark.sql("SELECT * FROM cves_by_os('Helix OS')")) == ids(by_os)
    counts = rankings.vendor_cve_counts(cat.links).filter(F.col("vendor") == "helixor").collect()[0]
    got = spark.sql("SELECT * FROM vendor_cve_count('helixor')").collect()[0]
    assert (got["n_links"], got["n_cves"]) == (counts["n_links"], counts["n_cves"])
    hits = spark.sql("SELECT * FROM search_cves('overflow')")
    assert ids(hits) == ids(cat.state.filter(F.lower("description").contains("overflow")))
