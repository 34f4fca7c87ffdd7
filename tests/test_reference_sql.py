"""Each job against independent reference SQL over the same raw tables."""

import pytest

from tests.helpers import assert_same_rows, duck
from vulnlake.plans import browse, exports, loading, reference_sql as R, weakness

CASES = [
    ("merge_cve_feed", loading.merge_cve_feed, R.CVE_STATE_SQL),
    ("build_product_catalog", loading.build_product_catalog, R.PRODUCT_LINKS_SQL),
    ("top_vendors", browse.top_vendors, R.TOP_VENDORS_SQL),
    ("resolve_feed_versions", loading.resolve_feed_versions, R.RESOLVED_VERSIONS_SQL),
    ("quarantine_invalid", loading.quarantine_invalid, R.QUARANTINE_SQL),
    ("tag_operating_systems", loading.tag_operating_systems, R.OS_TAGS_SQL),
    ("cves_by_os", browse.cves_by_os, R.CVES_BY_OS_SQL),
    ("extract_cve_cwe", loading.extract_cve_cwe, R.CVE_CWE_SQL),
    ("vendor_cve_counts", browse.vendor_cve_counts, R.VENDOR_CVE_COUNTS_SQL),
    ("ingest_report", loading.ingest_report, R.INGEST_REPORT_SQL),
    ("initial_load", loading.initial_load, R.INITIAL_LOAD_SQL),
    ("insert_new", loading.insert_new, R.INSERT_NEW_SQL),
    ("update_cves", loading.update_cves, R.UPDATE_CVES_SQL),
    ("union_feeds", loading.union_feeds, R.UNION_FEEDS_SQL),
    ("flatten_configurations", loading.flatten_configurations, R.FLATTEN_CONFIGURATIONS_SQL),
    ("top_cves", browse.top_cves, R.TOP_CVES_SQL),
    ("top_vendors_weekly", browse.top_vendors_weekly, R.TOP_VENDORS_WEEKLY_SQL),
    ("vendor_cve_counts_last_week", browse.vendor_cve_counts_last_week, R.VENDOR_CVE_COUNTS_LAST_WEEK_SQL),
    ("catalog_counts", browse.catalog_counts, R.CATALOG_COUNTS_SQL),
    ("cves_by_vendor", browse.cves_by_vendor, R.CVES_BY_VENDOR_SQL),
    ("cves_by_product", browse.cves_by_product, R.CVES_BY_PRODUCT_SQL),
    ("cvss_bands", browse.cvss_bands, R.CVSS_BANDS_SQL),
    ("filter_cvss", browse.filter_cvss, R.FILTER_CVSS_SQL),
    ("filter_published", browse.filter_published, R.FILTER_PUBLISHED_SQL),
    ("filter_modified", browse.filter_modified, R.FILTER_MODIFIED_SQL),
    ("page_cves", browse.page_cves, R.PAGE_CVES_SQL),
    ("lookup_by_key", browse.lookup_by_key, R.LOOKUP_BY_KEY_SQL),
    ("search_vendors", browse.search_vendors, R.SEARCH_VENDORS_SQL),
    ("cve_summaries", browse.cve_summaries, R.CVE_SUMMARIES_SQL),
    ("products_for_os", browse.products_for_os, R.PRODUCTS_FOR_OS_SQL),
    ("os_facets", browse.os_facets, R.OS_FACETS_SQL),
    ("read_os_rules", loading.read_os_rules, R.READ_OS_RULES_SQL),
    ("read_cwe_catalog", weakness.read_cwe_catalog, R.READ_CWE_CATALOG_SQL),
    ("extract_cwe_capec", weakness.extract_cwe_capec, R.EXTRACT_CWE_CAPEC_SQL),
    ("capecs_for_cwes", weakness.capecs_for_cwes, R.CAPECS_FOR_CWES_SQL),
    ("cwe_details", weakness.cwe_details, R.CWE_DETAILS_SQL),
    ("search_cves", browse.search_cves, R.SEARCH_CVES_SQL),
    ("search_cwes", weakness.search_cwes, R.SEARCH_CWES_SQL),
    ("classify_keywords", browse.classify_keywords, R.CLASSIFY_KEYWORDS_SQL),
    ("suggest_names", browse.suggest_names, R.SUGGEST_NAMES_SQL),
    ("page_vendors", browse.page_vendors, R.PAGE_VENDORS_SQL),
    ("page_cwes", weakness.page_cwes, R.PAGE_CWES_SQL),
    ("products_for_vendors", browse.products_for_vendors, R.PRODUCTS_FOR_VENDORS_SQL),
    ("cves_in_toplist", browse.cves_in_toplist, R.CVES_IN_TOPLIST_SQL),
    ("cves_for_all_os", browse.cves_for_all_os, R.CVES_FOR_ALL_OS_SQL),
    ("cves_for_all_vendors", browse.cves_for_all_vendors, R.CVES_FOR_ALL_VENDORS_SQL),
    ("filter_cves", browse.filter_cves, R.FILTER_CVES_SQL),
    ("cve_list_page", browse.cve_list_page, R.CVE_LIST_PAGE_SQL),
    ("cwes_for_cves", weakness.cwes_for_cves, R.CWES_FOR_CVES_SQL),
    ("pack_unpack_lists", weakness.pack_unpack_lists, R.PACK_UNPACK_LISTS_SQL),
    ("flatten_cves", loading.flatten_cves, R.FLATTEN_CVES_SQL),
    ("drop_rejected", loading.drop_rejected, R.DROP_REJECTED_SQL),
    ("select_cvss", loading.select_cvss, R.SELECT_CVSS_SQL),
    ("parse_feed_timestamps", loading.parse_feed_timestamps, R.PARSE_FEED_TIMESTAMPS_SQL),
    ("parse_cpes", loading.parse_cpes, R.PARSE_CPES_SQL),
    ("read_capec_catalog", weakness.read_capec_catalog, R.READ_CAPEC_CATALOG_SQL),
    ("export_catalog_json", exports.export_catalog_json, R.EXPORT_CATALOG_JSON_SQL),
    ("cve_details", browse.cve_details, R.CVE_DETAILS_SQL),
    ("cve_history", loading.cve_history, R.CVE_HISTORY_SQL),
    ("repair_catalog", loading.repair_catalog, R.REPAIR_CATALOG_SQL),
    ("yearly_statistics", browse.yearly_statistics, R.YEARLY_STATISTICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, name, job, sql, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    got = job(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=name in ORDERED)


ORDERED = {"top_vendors", "top_cves", "top_vendors_weekly"}


def test_approx_counts_within_bound(spark, sf001):
    approx = {r["vendor"]: r["approx_cves"] for r in browse.approx_vendor_cve_counts(spark, sf001).collect()}
    exact = {r["vendor"]: r["n_cves"] for r in browse.vendor_cve_counts(spark, sf001).collect()}
    assert set(approx) == {v for v, n in exact.items() if n > 0}
    for vendor, n in exact.items():
        assert abs(approx[vendor] - n) <= 0.05 * n + 2
