"""Vendor pages, attack patterns, product suggestions and refreshed links on hand-written rows."""

import datetime as dt
import os
import re

from tests.builders import day, item, node, write_tables
from vulnlake.operators import name_search, relations, search
from vulnlake.plans import browse, loading
from vulnlake.plans.context import Catalog
from vulnlake.sources.store import Warehouse

STATE = "cve_id string, description string, cvss double, published_date timestamp_ntz, last_modified_date timestamp_ntz"
LINKS = "id_cve string, vendor string, product string, version string"


def moment(hour):
    return None if hour is None else dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)


def test_vendor_pages(spark):
    state = spark.createDataFrame([(f"CVE-{i:02}", "d" * 300, 1.0 * i, moment(0), moment(i % 12 or None)) for i in range(24)], STATE)
    links = [(f"CVE-{i:02}", "acme", p, v) for i in range(24) for p in ("b", "a") for v in ("1", "2") if p == "b" or i < 3]
    links += [("CVE-05", "zeta", "a", "1"), ("CVE-05", "zeta", "a", "1")]
    found = relations.vendor_pages(state, spark.createDataFrame(links, LINKS), search.cve_list_order())
    assert found._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") == 2
    acme, zeta = found.orderBy("vendor").collect()
    assert (acme.n_cves, [tuple(p) for p in acme.products]) == (24, [("a", 3), ("b", 24)])
    assert [r.cve_id[-2:] for r in acme.recent_cves] == ["12", "00", "23", "11", "22", "10", "21", "09", "20", "08"]
    assert (zeta.n_cves, [tuple(p) for p in zeta.products]) == (1, [("a", 1)])
    assert tuple(zeta.recent_cves[0]) == ("CVE-05", "d" * 250, 5.0, moment(0), moment(5))


def test_attack_patterns_count_each_cve_once(spark):
    state = spark.createDataFrame([("A", "", 5.0, None, None), ("B", "", None, None, None), ("C", "", 9.0, None, None)], STATE)
    links = spark.createDataFrame([("A", "acme", p, v) for p in "xy" for v in "12"] + [("B", "acme", "x", "1"), ("C", "zeta", "x", "1")], LINKS)
    cwes = spark.createDataFrame([("A", "CWE-1"), ("A", "CWE-1"), ("A", "CWE-2"), ("B", "CWE-2"), ("C", "CWE-3")], "cve_id string, cwe_id string")
    capecs = spark.createDataFrame([("CWE-1", "P", "p"), ("CWE-2", "P", "p"), ("CWE-2", "P", "p"), ("CWE-2", "Q", "q")], "cwe_id string, capec_id string, name string")
    found = relations.attack_patterns_by_vendor(state, links, cwes, capecs).collect()
    assert sorted(map(tuple, found)) == [("acme", "P", "p", 2, 5.0), ("acme", "Q", "q", 2, 5.0)]


NAMES = [("acme", "web_server"), ("acme", "c\\+\\+"), ("Ünit", "x_1"), ("acme", "--"), ("node.js", "node"), ("100%", "db"), ("a", "a")]
TEXTS = ["Acme  WEB\nserver 2 of ACME", "acme c++ lib", "acmes web server", "acme webserver", "x 1 in ünit.", "x 12 in ünit", "node.js", "nodexjs node",
         "db at 100%", "db at 1000%", "acme -- web_server", "", None, "a", "the web server by acme, web server"]


def test_suggested_products_equal_comparing_everything(spark, sf001):
    def plain(text):
        return " ".join(text.lower().replace("\\", "").replace("_", " ").split())

    def holds(text, name):
        return bool(re.search(r"[^\W_]", name)) and bool(re.search(rf"(?<![^\W_]){re.escape(name)}(?![^\W_])", text))

    cat = Catalog(spark, sf001)
    linked = {r.id_cve for r in cat.links.select("id_cve").distinct().collect()}
    stored = [(r.cve_id, r.description) for r in cat.state.collect() if r.cve_id not in linked]
    catalogue = [tuple(r) for r in cat.products.collect()]
    for texts, pairs in ((list(enumerate(TEXTS)), NAMES), (stored, catalogue)):
        texts = [(str(i), t) for i, t in texts]
        found = name_search.suggest_products(spark.createDataFrame(texts, "cve_id string, description string"),
                                             spark.createDataFrame(pairs, "vendor string, product string"))
        expected = [(i, v, p) for i, t in texts for v, p in pairs if t and holds(plain(t), plain(v)) and holds(plain(t), plain(p))]
        assert expected and sorted(map(tuple, found.collect())) == sorted(expected)
    assert browse.suggest_missing_products(spark, sf001).count() == len(expected)


def test_texts_meet_only_the_names_in_them(spark):
    texts = spark.createDataFrame([(i, f"flaw in web server {i} of acme") for i in range(100)], "id int, text string")
    names = spark.createDataFrame([(f"server {i}",) for i in range(100)], "name string")
    assert name_search.cores_in_texts(texts, names).count() == 100


def test_refreshed_links(spark, scratch):
    uri = "cpe:2.3:a:{}:{}:{}:*".format
    data = write_tables(spark, os.path.join(scratch, "in"), [
        item("CVE-2020-0001", day(5), nodes=[node(uri("acme", "old", 1), uri("acme", "same", 1))], problemtypes=(("CWE-79", None),)),
        item("CVE-2020-0002", day(5), pos=1, nodes=[node(uri("acme", "same", 1))], problemtypes=()),
        item("CVE-2020-0001", day(6), modified="2020-10-06T00:00Z", problemtypes=(("CWE-89",),),
             nodes=[node(uri("acme", "same", 2), uri("acme", "acme_os", 1))]),
        item("CVE-2020-0002", day(6), pos=1, nodes=[node(uri("never", "applied", 1))])])
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    expected = [("1", "product", "acme", "acme_os", "added"), ("1", "product", "acme", "old", "removed"), ("1", "product", "acme", "same", "kept"),
                ("1", "weakness", None, "CWE-79", "removed"), ("1", "weakness", None, "CWE-89", "added"), ("2", "product", "acme", "same", "kept")]
    versions = []
    for _ in range(2):
        found = loading.refresh_cve_links(spark, data, warehouse=wh.root).collect()
        assert sorted(((r.cve_id[-1], *r[1:]) for r in found), key=str) == expected
        versions.append(wh.versions())
    assert versions[0] == versions[1]
    stored = wh.read("cve_product").select("id_cve", "product", "version").collect()
    assert sorted((r[0][-1], *r[1:]) for r in stored) == [("1", "acme_os", "1"), ("1", "same", "2"), ("2", "same", "1")]
    assert {r.name for r in wh.read("product").collect()} == {"old", "same", "acme_os"}
    assert [r.name for r in wh.read("operating_system").collect()] == ["Acme OS"]
