"""Browsing jobs over the CVE state: counts, rankings, link sets, facets,
searches, pages and display fields."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.functions import display
from vulnlake.functions.keywords import classify
from vulnlake.operators import name_search, rankings, relations, search, statistics
from vulnlake.operators import ranked_search as ranked
from vulnlake.operators.ordering import number_rows_within
from vulnlake.operators.paging import page
from vulnlake.plans.context import Catalog, browsing_catalog
from vulnlake.sources.store import warehouse_for

# Default evaluation time of the time-windowed jobs.
AS_OF = dt.datetime(2020, 10, 19, 12, 0, 0)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of CVEs, vendors and (vendor, product) pairs in the catalogue."""
    cat = browsing_catalog(spark, data_dir)
    return rankings.catalog_counts(cat.state, cat.links)


def vendor_cve_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: link rows and distinct CVEs."""
    cat = browsing_catalog(spark, data_dir)
    return rankings.vendor_cve_counts(cat.links, cat.vendors)


def vendor_cve_counts_last_week(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per vendor: the counts over CVEs modified in the calendar week before as_of's week."""
    cat = browsing_catalog(spark, data_dir)
    return rankings.vendor_cve_counts_last_week(cat.state, cat.links, cat.vendors, as_of)


def approx_vendor_cve_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap per-vendor estimate of distinct CVEs for dashboards."""
    return rankings.approx_vendor_cve_counts(browsing_catalog(spark, data_dir).links)


def os_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS types in use with the OS names of each type, for the filter form."""
    return rankings.os_facets(browsing_catalog(spark, data_dir).tags)


def top_vendors(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The ten vendors with the most distinct CVEs; stored when a warehouse is set."""
    ranking = rankings.top_vendors(browsing_catalog(spark, data_dir, warehouse=warehouse).links)
    wh = warehouse_for(spark, warehouse)
    if wh is None:
        return ranking
    version = wh.publish({"top_vendors": ranking}, based_on=wh.current())
    return wh.read("top_vendors", version)


def top_vendors_weekly(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The top-vendor ranking over CVEs published in the seven days up to as_of, computed live."""
    cat = browsing_catalog(spark, data_dir)
    return rankings.top_vendors_weekly(cat.state, cat.links, as_of)


def top_cves(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
             warehouse: str | None = None) -> DataFrame:
    """The ten highest-scored CVEs published in the week up to as_of; stored when a warehouse is set."""
    ranking = rankings.top_cves(browsing_catalog(spark, data_dir, materialize=False, warehouse=warehouse).state, as_of)
    wh = warehouse_for(spark, warehouse)
    if wh is None:
        return ranking
    version = wh.publish({"top_cves": ranking}, based_on=wh.current())
    return wh.read("top_cves", version)


def cves_in_toplist(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                    warehouse: str | None = None) -> DataFrame:
    """Full CVE rows of the stored top-CVE list (the current ranking when none is stored)."""
    cat = browsing_catalog(spark, data_dir, warehouse=warehouse)
    wh = warehouse_for(spark, warehouse)
    if wh is not None and wh.current() and "top_cves" in wh.manifest(wh.current()):
        top = wh.read("top_cves")
    else:
        top = rankings.top_cves(cat.state, as_of)
    return relations.cves_in_toplist(cat.state, top)


def cves_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of CVEs of each vendor."""
    return relations.cves_by_vendor(browsing_catalog(spark, data_dir).links)


def cves_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of CVEs of each (vendor, product)."""
    return relations.cves_by_product(browsing_catalog(spark, data_dir).links)


def cves_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of CVEs of each operating system."""
    cat = browsing_catalog(spark, data_dir)
    return relations.cves_by_os(cat.links, cat.tags, cat.rules_small)


def vendor_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's page: its products with their CVE counts and its ten most recent CVEs."""
    cat = browsing_catalog(spark, data_dir)
    return relations.vendor_pages(cat.state, cat.links, search.cve_list_order())


def vendor_attack_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attack patterns that each vendor's CVEs are open to through their weaknesses."""
    cat = browsing_catalog(spark, data_dir)
    cwes = relations.cwes_for_cves(cat.cve_cwe, cat.cwe)
    capecs = relations.capecs_for_cwes(cat.cwe_capec, cat.capec, cat.catalogues_small)
    return relations.attack_patterns_by_vendor(cat.state, cat.links, cwes, capecs)


def suggest_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose vendor and product name both stand in the description of a CVE without products."""
    cat = browsing_catalog(spark, data_dir)
    unlinked = cat.state.join(cat.links.select(F.col("id_cve").alias("cve_id")), "cve_id", "left_anti")
    return name_search.suggest_products(unlinked, cat.products)


def products_for_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's products."""
    return relations.products_for_vendors(browsing_catalog(spark, data_dir).links)


def products_for_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with their vendor under the OS that tags them."""
    return relations.products_for_os(browsing_catalog(spark, data_dir).tags)


# Facet cases of the OS and vendor set filters: (case_id, chosen names, match mode).
OS_FACET_CASES = [
    (1, ["Helix OS"], "all"),
    (2, ["Helix OS", "Helix OS Server"], "all"),
    (3, ["Helix OS", "Helix OS Server"], "any"),
    (4, ["Quill Linux", "No Such OS"], "all"),
    (5, ["Quill Linux", "No Such OS"], "any"),
    (6, ["Quill Linux", "Quill Linux"], "all"),
]
VENDOR_FACET_CASES = [
    (1, ["helixor"], "all"),
    (2, ["helixor", "orvanta"], "all"),
    (3, ["helixor", "orvanta"], "any"),
    (4, ["helixor", "Helixor"], "all"),
    (5, ["quillon", "tesserat", "brankon"], "any"),
]


def cves_for_all_os(spark: SparkSession, data_dir: str, cases=None) -> DataFrame:
    """OS facet: CVEs in the set of every chosen OS (or of any, with match 'any')."""
    cat = browsing_catalog(spark, data_dir)
    choices = search.choice_table(spark, cases or OS_FACET_CASES, "os_name")
    return search.cves_for_all(cat.links, choices, "os_name", cat.tags, cat.rules_small)


def cves_for_all_vendors(spark: SparkSession, data_dir: str, cases=None) -> DataFrame:
    """Vendor facet: CVEs in the set of every chosen vendor (or of any, with match 'any')."""
    cat = browsing_catalog(spark, data_dir)
    choices = search.choice_table(spark, cases or VENDOR_FACET_CASES, "vendor")
    return search.cves_for_all(cat.links, choices, "vendor")


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lookups of a key table: every feed id, as delivered and lower-cased."""
    cat = browsing_catalog(spark, data_dir, materialize=False)
    ids = cat.items.select(F.col("cve_id").alias("key")).filter(F.col("key").isNotNull())
    keys = ids.unionByName(ids.select(F.lower("key").alias("key"))).distinct()
    return search.lookup_by_key(cat.state, keys, "cve_id").select("key", "cve_id", "description", "cvss")


# Search terms of the keyword jobs.
CVE_KEYWORDS = ["overflow", " cve-2019-0007 ", ".", "SQL_injection", "漏洞", "auth%bypass"]
VENDOR_KEYWORDS = ["helix", "LABS", "soft", "x_"]


def search_cves_table(state: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """(keyword, cve_id, pos) for several keywords in one pass over the state.

    The full list ('.') runs from the newest change, other results by falling id.
    """
    hits = search.rows_by_case(state, [(kw, search.keyword_predicate(kw)) for kw in keywords], "keyword")
    listed = [F.when(F.col("keyword") == ".", F.col(c)).alias(c) for c in ("last_modified_date", "published_date")]
    numbered = number_rows_within(hits.select("keyword", "cve_id", *listed), "keyword", search.cve_list_order(), "pos")
    return numbered.select("keyword", "cve_id", "pos")


def search_cves(spark: SparkSession, data_dir: str, keywords: Sequence[str] = CVE_KEYWORDS) -> DataFrame:
    """Keyword search: id lookup, '.' for everything, or a case-insensitive description match."""
    out = search_cves_table(browsing_catalog(spark, data_dir, materialize=False).state, keywords)
    return out.select("keyword", "pos", "cve_id")


def search_vendors(spark: SparkSession, data_dir: str, keywords: Sequence[str] = VENDOR_KEYWORDS) -> DataFrame:
    """Vendors whose name contains each keyword, ignoring case, in name order."""
    vendors = browsing_catalog(spark, data_dir).vendors
    parts = [search.search_vendors(vendors, kw).withColumn("keyword", F.lit(kw)) for kw in keywords]
    out = number_rows_within(_union(parts), "keyword", [F.col("vendor").asc()], "pos")
    return out.select("keyword", "pos", "vendor")


def suggest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete: vendors for typed prefixes (their first 2, 3 and 5 characters, as is and upper-cased)."""
    vendors = browsing_catalog(spark, data_dir).vendors
    cuts = [F.substring("vendor", 1, n) for n in (2, 3, 5)]
    typed = vendors.select(F.explode(F.array(*cuts, *[F.upper(c) for c in cuts])).alias("prefix")).distinct()
    return search.suggest_names(vendors, typed)


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms drawn from the feeds classified as CVE id, CWE id or free text."""
    items = browsing_catalog(spark, data_dir).items
    ids = items.filter(F.col("cve_id").isNotNull()).select(
        F.concat(F.lit(" "), F.lower("cve_id"), F.lit(" ")).alias("term"))
    cwes = items.select(F.explode(F.flatten("problemtypes")).alias("term"))
    words = items.select(F.get(F.split(F.get(F.col("descriptions"), 0).getField("value"), " "), 0).alias("term"))
    terms = ids.unionByName(cwes).unionByName(words).filter(F.col("term").isNotNull()).distinct()
    kind, ident = classify(F.col("term"))
    return terms.select("term", kind.alias("kind"), ident.alias("id"))


PUBLISHED_CASES = [
    (1, "from", "2020-10-12", None),
    (2, "until", "2004-01-05", None),
    (3, "between", "2019-01-01", "2019-01-31"),
    (4, "since", "2020-01-01", None),
    (5, "from", "2020-02-30", None),
    (6, "between", "2019-01-01", None),
]
MODIFIED_CASES = [
    (1, dt.datetime(2020, 10, 10), dt.datetime(2020, 10, 12)),
    (2, dt.datetime(2020, 10, 18), None),
    (3, None, dt.datetime(2003, 1, 1)),
    (4, None, None),
]
CVSS_CASES = [(1, "more_than", "9"), (2, "less_than", "2.5"), (3, "equal", "7.9"), (4, "equal", "0"),
              (5, "more_than", "high"), (6, "above", "5")]


def _cases(state: DataFrame, predicates: list[tuple[int, Column]]) -> DataFrame:
    return search.rows_by_case(state, predicates).select("case_id", "cve_id")


def filter_published(spark: SparkSession, data_dir: str, cases=PUBLISHED_CASES) -> DataFrame:
    """Publication-date facet cases: from, until or between midnight bounds."""
    state = browsing_catalog(spark, data_dir, materialize=False).state
    return _cases(state, [(c, search.published_predicate(m, a, b)) for c, m, a, b in cases])


def filter_modified(spark: SparkSession, data_dir: str, cases=MODIFIED_CASES) -> DataFrame:
    """Modification-time cases: inclusive between two bounds, strict with one."""
    state = browsing_catalog(spark, data_dir, materialize=False).state
    return _cases(state, [(c, search.modified_predicate(a, b)) for c, a, b in cases])


def filter_cvss(spark: SparkSession, data_dir: str, cases=CVSS_CASES) -> DataFrame:
    """Score facet cases: more than, less than or equal to a value."""
    state = browsing_catalog(spark, data_dir, materialize=False).state
    return _cases(state, [(c, search.cvss_predicate(m, v)) for c, m, v in cases])


# Faceted filter cases: (case_id, facets).
FILTER_CASES = [
    (1, {"date_mode": "from", "date_start": "2020-01-01", "cvss_mode": "more_than", "cvss_value": "7",
         "os": ["Helix OS"], "vendor": ["helixor"]}),
    (2, {"vendor": ["helixor", "orvanta"]}),
    (3, {"os": ["Quill Linux", "Quill Linux LTS"], "match": "any"}),
    (4, {}),
    (5, {"cvss_mode": "more_than", "cvss_value": "x", "vendor": ["helixor"]}),
    (6, {"os": ["No Such OS"]}),
]


def filter_cves_rows(cat: Catalog, facets: dict) -> DataFrame:
    """State rows passing every active facet; none when no facet is active or one is invalid."""
    return search.facet_filter(cat.state, cat.links, cat.tags, facets, cat.rules_small)


def filter_cves(spark: SparkSession, data_dir: str, cases=FILTER_CASES) -> DataFrame:
    """Faceted filter cases with 1-based positions in CVE list order."""
    cat = browsing_catalog(spark, data_dir)
    state = cat.state.select("cve_id", "cvss", "published_date", "last_modified_date")
    matched = search.facet_filter_cases(state, cat.links, cat.tags, cases, cat.rules_small).drop("cvss")
    out = number_rows_within(matched, "case_id", search.cve_list_order(), "pos")
    return out.select("case_id", "pos", "cve_id")


PAGE_CASES = [(1, 1, 10), (2, 3, 40), (3, 1_000_000, 20), (4, 0, 10)]


def page_cves(spark: SparkSession, data_dir: str, cases=PAGE_CASES) -> DataFrame:
    """Pages of the CVE list (newest modification first) with exact totals."""
    state = browsing_catalog(spark, data_dir).state
    parts = [page(state, search.cve_list_order(), p, s).select(F.lit(c).cast("int").alias("case_id"), "pos",
                                                             "cve_id", "total")
             for c, p, s in cases]
    return _union(parts)


VENDOR_PAGE_CASES = [(1, 1, 10, None), (2, 2, 20, None), (3, 1, 10, "soft")]


def page_vendors(spark: SparkSession, data_dir: str, cases=VENDOR_PAGE_CASES) -> DataFrame:
    """Pages of vendors in name order with their link and CVE counts, optionally after a search."""
    cat = browsing_catalog(spark, data_dir)
    counted = rankings.vendor_cve_counts(cat.links, cat.vendors)
    parts = []
    for c, p, s, kw in cases:
        listed = search.search_vendors(counted, kw) if kw else counted
        parts.append(page(listed, [F.col("vendor").asc()], p, s, with_total=False)
                     .select(F.lit(c).cast("int").alias("case_id"), "pos", "vendor", "n_links", "n_cves"))
    return _union(parts)


def cvss_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display band and label of each CVE's score."""
    state = browsing_catalog(spark, data_dir, materialize=False).state
    return state.select("cve_id", "cvss", display.cvss_band(F.col("cvss")).alias("band"),
                        display.cvss_label(F.col("cvss")).alias("label"))


def ranked_search(spark: SparkSession, data_dir: str, searches: DataFrame) -> DataFrame:
    """The ten best CVEs for each ``search`` of several words, by their descriptions."""
    texts = browsing_catalog(spark, data_dir, materialize=False).state.select(F.col("cve_id").alias("id"), F.col("description").alias("text"))
    return ranked.ranked_search(texts, searches).select("search", "pos", F.col("id").alias("cve_id"), "score")


def yearly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """CVEs and their mean score by publication year, operating-system type and severity band, with all subtotals."""
    cat = browsing_catalog(spark, data_dir)
    return statistics.yearly_statistics(cat.state, cat.links, cat.tags, cat.rules_small)


def summaries(state: DataFrame) -> DataFrame:
    return state.select(
        "cve_id",
        display.summary(F.col("description")).alias("summary"),
        display.title(F.col("cve_id"), F.col("description")).alias("title"),
        display.impact_class(F.col("cvss_confidentiality_impact")).alias("conf_class"),
        display.impact_class(F.col("cvss_integrity_impact")).alias("integ_class"),
        display.impact_class(F.col("cvss_availability_impact")).alias("avail_class"),
        display.display_time(F.col("published_date")).alias("published"),
        display.display_time(F.col("last_modified_date")).alias("modified"))


def cve_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short summary, page title, impact classes and formatted dates of each CVE."""
    return summaries(browsing_catalog(spark, data_dir, materialize=False).state)


def cve_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CVE: weaknesses, their attack patterns, affected products and OS names."""
    cat = browsing_catalog(spark, data_dir)
    cwes = relations.cwes_for_cves(cat.cve_cwe, cat.cwe)
    capecs = relations.capecs_for_cwes(cat.cwe_capec, cat.capec, cat.catalogues_small)
    return relations.cve_details(cat.state, cwes, capecs, cat.links, cat.tags, cat.rules_small)


# CVE list page cases: (case_id, keyword, facets, page, size).
LIST_PAGE_CASES = [
    (1, "overflow", {}, 1, 10),
    (2, None, FILTER_CASES[0][1], 1, 20),
    (3, None, {}, 2, 10),
    (4, "overflow", FILTER_CASES[1][1], 2, 10),
]


def cve_list_rows(cat: Catalog, keyword: str | None, facets: dict) -> tuple[DataFrame, list[Column]]:
    """A keyword beats facets, facets beat the full list."""
    if keyword:
        return search.search_cves(cat.state, keyword)
    if facets:
        return filter_cves_rows(cat, facets), search.cve_list_order()
    return cat.state, search.cve_list_order()


def cve_list_page(spark: SparkSession, data_dir: str, cases=LIST_PAGE_CASES) -> DataFrame:
    """The CVE list page: chosen list, paged, each row with summary, band and label."""
    cat = browsing_catalog(spark, data_dir)
    parts = []
    for c, kw, facets, p, s in cases:
        rows, order = cve_list_rows(cat, kw, facets)
        decorated = rows.select(
            *rows.columns, display.summary(F.col("description")).alias("summary"),
            display.cvss_band(F.col("cvss")).alias("band"), display.cvss_label(F.col("cvss")).alias("label"))
        parts.append(page(decorated, order, p, s).select(
            F.lit(c).cast("int").alias("case_id"), "pos", "cve_id", "summary", "band", "label", "total"))
    return _union(parts)
