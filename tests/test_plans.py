"""Plan shape: equi-joins for matching, no Python in core jobs, pruned scans."""

import datetime as dt
import re

import pytest

from tests.builders import day, item, node, write_tables
from vulnlake.operators import subscriptions as subs
from vulnlake.plans import browse, loading
from vulnlake.plans.context import Catalog, browsing_catalog
from vulnlake.plans.subscriptions import Intake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_uses_equi_joins(spark, sf001):
    cat = Catalog(spark, sf001)
    plan = physical(subs.match_subscriptions(Intake(cat).live(), cat.state, cat.links, dt.datetime(2020, 10, 19, 12)))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("job", [browse.top_vendors, browse.filter_cves, browse.search_cves, loading.merge_cve_feed,
                                 browse.cves_by_os, browse.vendor_cve_counts])
def test_core_jobs_stay_in_the_jvm(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(loading.merge_cve_feed(spark, sf001))
    assert "ReadSchema" in plan and "assigner" not in plan.split("ReadSchema", 1)[1].split("\n", 1)[0]


def test_filters_reach_the_scan(spark, sf001):
    cat = Catalog(spark, sf001)
    plan = physical(cat.state.filter("published_date >= TIMESTAMP_NTZ'2020-01-01 00:00:00'"))
    assert "PushedFilters" in plan and "published_date" in plan.split("PushedFilters", 1)[1].split("\n", 1)[0]


@pytest.mark.parametrize("job", [browse.cvss_bands, browse.top_cves, browse.filter_cvss])
def test_single_pass_jobs_write_nothing(spark, sf001, job, monkeypatch):
    monkeypatch.setattr("vulnlake.plans.context.materialize", lambda *_: pytest.fail("wrote an intermediate table"))
    assert "nvd_items.parquet" in physical(job(spark, sf001))


def test_browsing_reads_the_published_snapshot(spark, scratch):
    raw = write_tables(spark, f"{scratch}/raw", [item("CVE-2020-0001", day(5), nodes=[node("cpe:2.3:a:acme:acme_os:1:*")])])
    loading.merge_cve_feed(spark, raw, warehouse=f"{scratch}/wh")
    cat = browsing_catalog(spark, raw, warehouse=f"{scratch}/wh")
    bands = cat.state.select("cve_id", "cvss").filter("cvss > 7")
    assert "nvd_items" not in physical(bands) and "description" not in physical(bands)
    assert [r["cve_id"] for r in bands.collect()] == ["CVE-2020-0001"]
    fresh = Catalog(spark, raw, materialize=False)
    for name in ("state", "links", "cve_cwe", "vendors", "products", "tags"):
        stored, derived = getattr(cat, name), getattr(fresh, name)
        assert sorted(map(str, stored.collect())) == sorted(map(str, derived.select(*stored.columns).collect())), name


@pytest.mark.parametrize("job", [browse.cves_for_all_os, browse.cves_for_all_vendors])
def test_chosen_names_select_links_before_any_shuffle(spark, sf001, job):
    plan = physical(job(spark, sf001))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert shuffles and all("case_id" in keys for keys in shuffles if "id_cve" in keys or "cve_id" in keys)
