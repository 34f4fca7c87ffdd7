"""Feed documents, archives, catalogues and the snapshot store."""

import io
import json
import os
import zipfile

import pandas as pd
import pytest

from tests.builders import day, item, node, write_tables
from vulnlake.operators import weakness
from vulnlake.plans import browse, loading
from vulnlake.sources.store import Warehouse


def nvd_doc(*items):
    return {"CVE_Items": list(items)}


def raw_item(cve_id, nodes=()):
    return {"cve": {"CVE_data_meta": {"ID": cve_id, "ASSIGNER": "cna@vendor.example"},
                    "problemtype": {"problemtype_data": [{"description": [{"lang": "en", "value": "CWE-79"}]}]},
                    "references": {"reference_data": [{"url": "https://ref.example/a", "name": "a",
                                                       "refsource": "MISC", "tags": ["Patch"]}]},
                    "description": {"description_data": [{"lang": "en", "value": "made-up flaw"}]}},
            "configurations": {"CVE_data_version": "4.0", "nodes": list(nodes)},
            "impact": {"baseMetricV3": {"cvssV3": {"baseScore": 9.8, "baseSeverity": "CRITICAL",
                                                   "attackVector": "NETWORK"},
                                        "exploitabilityScore": 3.9, "impactScore": 5.9}},
            "publishedDate": "2020-01-05T10:15Z", "lastModifiedDate": "2020-01-06T10:15Z"}


def test_capec_rich_text(spark):
    rows = [
        ("1", "Pattern one", {"text": "plain", "paragraphs": None}, None,
         [{"text": None, "paragraphs": ["a", "", "b"]}, {"text": "", "paragraphs": None}, None], ["79", "79"], "ok"),
        ("2", "Pattern two", {"text": " ", "paragraphs": ["x", "y"]}, ["needs access"], None, ["89"], "ok"),
        ("3", None, {"text": "t", "paragraphs": None}, None, None, [], "ok"),
    ]
    df = spark.createDataFrame(rows, weakness_schema())
    got = {r["capec_id"]: r for r in weakness.read_capec_catalog(df).collect()}
    assert sorted(got) == ["CAPEC-1", "CAPEC-2"]
    assert got["CAPEC-1"]["description"] == "plain" and got["CAPEC-1"]["prerequisites"] == ["no"]
    assert got["CAPEC-1"]["mitigations"] == ["a b"]
    assert got["CAPEC-2"]["description"] == "x y" and got["CAPEC-2"]["mitigations"] == ["no"]
    cwe = spark.createDataFrame([("CWE-79", "XSS", "d")], "cwe_id string, name string, description string")
    links = sorted(tuple(r) for r in weakness.extract_cwe_capec(weakness.read_capec_catalog(df), cwe).collect())
    assert links == [("CWE-79", "CAPEC-1"), ("CWE-79", "CAPEC-1")]


def weakness_schema():
    from vulnlake.schemas import ATTACK_PATTERNS
    return ATTACK_PATTERNS


def test_cwe_catalogue_placeholders(spark):
    df = spark.createDataFrame([("79", " XSS ", "desc", None, "Stable"), ("80", None, "x", None, "Draft")],
                               "id string, name string, description string, extended_description string, status string")
    got = sorted(tuple(r) for r in weakness.read_cwe_catalog(df).collect())
    assert got == [("CWE-79", " XSS ", "desc"), ("NVD-CWE-Other", "NVD-CWE-Other", "NVD's other CWE"),
                   ("NVD-CWE-noinfo", "NVD-CWE-noinfo", "NVD's no info CWE")]


def test_snapshots_publish_together(spark, scratch):
    items = [item("CVE-2020-0020", day(5), nodes=[node("cpe:2.3:o:acme:acme_os:1:*")]),
             item("CVE-2020-0020", day(6), feed="nvdcve-1.1-modified", modified="2020-05-01T00:00Z",
                  description="edited"),
             item("CVE-2020-0021", day(6), feed="nvdcve-1.1-recent", nodes=[node("cpe:2.3:a:zeta:portal:1:*")])]
    folder = write_tables(spark, os.path.join(scratch, "in"), items)
    root = os.path.join(scratch, "wh")
    loaded = loading.initial_load(spark, folder, warehouse=root)
    assert [r["cve_id"] for r in loaded.collect()] == ["CVE-2020-0020"]
    wh = Warehouse(spark, root)
    first = wh.current()
    assert set(wh.manifest(first)) == {"cve", "cve_cwe", "cve_product", "vendor", "product", "operating_system",
                                       "quarantine"}
    merged = loading.merge_cve_feed(spark, folder, warehouse=root)
    assert sorted(r["cve_id"] for r in merged.collect()) == ["CVE-2020-0020", "CVE-2020-0021"]
    assert len(wh.versions()) == 3
    assert {"cve", "actions", "quarantine", "vendor", "product", "cve_product"} <= set(wh.manifest(wh.current()))
    assert sorted(r["name"] for r in wh.read("vendor").collect()) == ["acme", "zeta"]
    again = loading.merge_cve_feed(spark, folder, warehouse=root)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    top = browse.top_vendors(spark, folder, warehouse=root)
    assert [r["vendor"] for r in top.collect()] == ["zeta", "acme"]
    assert "top_vendors" in wh.manifest(wh.current()) and "cve" in wh.manifest(wh.current())


def test_weakness_catalogs_published_together(spark, scratch):
    import os as _os
    from tests.conftest import data_root
    from vulnlake.plans import weakness as weakness_jobs

    root = _os.path.join(scratch, "wh")
    cwe = weakness_jobs.load_weakness_catalogs(spark, _os.path.join(data_root(), "sf0.001"), warehouse=root)
    wh = Warehouse(spark, root)
    assert set(wh.manifest(wh.current())) == {"cwe", "capec", "cwe_capec"}
    assert cwe.count() == wh.read("cwe").count() > 2
    known = {r["cwe_id"] for r in wh.read("cwe").collect()}
    assert {r["id_cwe"] for r in wh.read("cwe_capec").collect()} <= known
